"""DuckDB SQL for ingesting landed CSV lines."""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'

CLASSIFIED_LINES = f"""(
    SELECT *,
        CASE WHEN line_no = 1 OR starts_with(line_text, 'customerID,') THEN 'header'
            WHEN line_text = '' THEN 'blank'
            WHEN coalesce(len(fields) <> width, true) THEN 'malformed'
            WHEN fields[1] IS NULL THEN 'no_id'
            ELSE 'loaded' END AS status
    FROM (
        SELECT *,
            CASE file_kind WHEN 'customers' THEN 2 WHEN 'services' THEN 3
                WHEN 'contracts' THEN 4 WHEN 'accounts' THEN 21 END AS width,
            CASE WHEN regexp_full_match(line_text || ',', '({_FIELD_PATTERN},)+') THEN list_transform(
                regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1),
                lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
            ) END AS fields
        FROM csv_lines))"""

LINE_LEDGER = f"""
SELECT line_id, file_kind, status,
    loaded[1] AS customer_id,
    CASE WHEN file_kind = 'customers' THEN loaded[2] END AS customer_description,
    CASE WHEN file_kind = 'services' THEN loaded[2] END AS phone_description,
    CASE WHEN file_kind = 'services' THEN loaded[3] END AS internet_description,
    CASE WHEN file_kind = 'contracts' THEN loaded[2] END AS subscription_description,
    CASE WHEN file_kind = 'contracts' THEN loaded[3] END AS contract_description,
    CASE WHEN file_kind = 'contracts' THEN loaded[4] END AS total_charges
FROM (SELECT *, CASE WHEN status = 'loaded' THEN fields END AS loaded FROM {CLASSIFIED_LINES})
WHERE file_kind IN ('customers', 'services', 'contracts')
"""

COLUMN_TYPES = f"""
SELECT file_name, file_kind, field_no::INT AS field_no,
    CASE WHEN bool_and(whole AND try_cast(value AS INT) IS NOT NULL) FILTER (present) THEN 'int'
        WHEN bool_and(whole AND try_cast(value AS BIGINT) IS NOT NULL) FILTER (present)
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\\.[0-9]+)?')) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(value) AS value_count,
    count(*) - count(value) AS null_count
FROM (
    SELECT *, value IS NOT NULL AS present, regexp_full_match(value, '-?[0-9]+') AS whole
    FROM (
        SELECT file_name, file_kind, unnest(fields) AS value,
            generate_subscripts(fields, 1) AS field_no
        FROM {CLASSIFIED_LINES}
        WHERE status IN ('loaded', 'no_id')))
GROUP BY ALL
"""
