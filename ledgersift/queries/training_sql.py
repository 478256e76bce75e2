"""DuckDB SQL for the class weights and kernel gamma derived from each training set."""

CLASS_WEIGHTS = """
SELECT *, sum(class_count) OVER strategy / (count(*) OVER strategy * class_count) AS weight
FROM (SELECT resampling, label, count(*) AS class_count FROM prepared_rows WHERE split = 'train' GROUP BY ALL)
WINDOW strategy AS (PARTITION BY resampling)"""

KERNEL_GAMMA = """
SELECT resampling, count(DISTINCT row_id) AS row_count, var_pop(value) AS cell_variance,
    IF(min(value) = max(value), 1, 1 / nullif(27 * cell_variance, 0)) AS gamma_scale, 1 / 27 AS gamma_auto
FROM (SELECT resampling, row_id, unnest(features) AS value FROM prepared_rows WHERE split = 'train')
GROUP BY resampling"""
