"""Exact nearest-neighbour queries in DuckDB SQL. They compute all pairwise distances, so only suit small tables."""

_TRAIN_CTE = "train AS (SELECT * FROM prepared_rows WHERE resampling = 'none' AND split = 'train')"

MINORITY_NEIGHBORS = f"""
WITH {_TRAIN_CTE}, minority AS (
    SELECT * FROM train WHERE label = (SELECT IF(2 * sum(label) <= count(*), 1, 0) FROM train)
)
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY distance, neighbor_id))::INTEGER AS neighbor_rank,
    neighbor_id, distance
FROM (
    SELECT a.row_id, b.row_id AS neighbor_id, list_distance(a.features, b.features) AS distance
    FROM minority a JOIN minority b ON a.row_id != b.row_id
) QUALIFY neighbor_rank <= 5"""

TOMEK_LINKS = f"""
WITH {_TRAIN_CTE}, from_frauds AS (
    SELECT a.row_id AS fraud_id, min({{d: list_distance(a.features, b.features), id: b.row_id}}) AS nearest
    FROM train a JOIN train b ON a.row_id != b.row_id WHERE a.label = 1 GROUP BY a.row_id
), chosen AS (
    SELECT fraud_id, nearest.d AS distance, train.* FROM from_frauds JOIN train ON row_id = nearest.id
    WHERE label = 0
)
SELECT fraud_id, a.row_id AS legit_id, distance
FROM chosen a JOIN train b ON a.row_id != b.row_id GROUP BY fraud_id, a.row_id, distance
HAVING (min({{d: list_distance(a.features, b.features), id: b.row_id}})).id = fraud_id"""
