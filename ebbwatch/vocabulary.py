"""Labels and codes shared by the billing system and the reports."""

# Values of the churn column. Null means that the status is unknown.
ACTIVE = 0
CHURNED = 1

# Contract types and payment methods. If a text matches several, the first listed takes precedence.
CONTRACT_TYPES = ("Month-to-month", "One year", "Two year")
PAYMENT_METHODS = (
    "Electronic check",
    "Credit card (automatic)",
    "Bank transfer (automatic)",
    "Mailed check",
)
UNKNOWN = "Unknown"

# Internet add-ons, in the order they appear in a description.
ADD_ONS = (
    "online security",
    "online backup",
    "device protection",
    "tech support",
    "streaming tv",
    "streaming movies",
)

# Status of a customer record that passed delivery validation.
ACCEPTED = "accepted"

# Tenure cluster labels.
RISK = "Risk"
NOT_RISK = "Not Risk"

# Rollup placeholder for a report column that the row is not grouped by.
ALL = "All"

# Report placeholder for customers who belong to no segment in a family.
NO_SEGMENT = "none"
