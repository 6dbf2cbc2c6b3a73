"""DuckDB SQL for silhouette scores of the stored centers, using pairwise tenure distances."""

from ebbwatch.plans.shared_sql import cluster_assignment_ctes

SILHOUETTE_SCORES = f"""
WITH {cluster_assignment_ctes("base", "subscribers")},
tenures AS (
    SELECT family, segment, center_id, center, months_subscribed::DOUBLE AS months, count(*) AS n
    FROM base_placed GROUP BY ALL),
distances AS (
    SELECT own.*, other.center_id AS other_id, sum(other.n) AS size,
        sum(other.n * (own.months - other.months) ** 2) AS distance
    FROM tenures own JOIN tenures other USING (family, segment) GROUP BY ALL),
scores AS (
    SELECT family, segment, center_id, center, months, n,
        min(distance / nullif(size - 1, 0)) FILTER (other_id = center_id) AS within,
        min(distance / size) FILTER (other_id <> center_id) AS nearest
    FROM distances GROUP BY ALL)
SELECT family, segment, sum(n)::BIGINT AS customers,
    count(DISTINCT center_id)::INT AS used_clusters,
    sum(n * (months - center) ** 2) AS squared_error,
    CASE WHEN used_clusters > 1 THEN
        sum(n * coalesce((nearest - within) / greatest(within, nearest), 0)) / sum(n)
    END AS silhouette
FROM scores GROUP BY family, segment
"""
