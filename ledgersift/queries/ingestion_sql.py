"""DuckDB SQL versions of the CSV ingestion queries."""

_QUOTED_FIELD_PATTERN = '"((?:[^"]|"")*)"([^",][^,]*)?'
_FIELD_PATTERN = f'({_QUOTED_FIELD_PATTERN}|[^",][^,]*|)'
_MONEY_COLUMNS = (
    "amount",
    "oldbalanceorg",
    "newbalanceorig",
    "oldbalancedest",
    "newbalancedest",
)
_TYPED_COLUMNS = (
    "step, txn_type, amount, nameorig, oldbalanceorg, newbalanceorig, "
    "namedest, oldbalancedest, newbalancedest, isfraud"
)

# Defines the `checked` CTE (deduplicated lines with validation status) and the `accepted` CTE (typed payments).
VALIDATED_LINES = rf"""
lines AS (
    SELECT file_name, line_no, regexp_replace(any_value(line_text), '\r$', '') AS line, count(*) AS deliveries
    FROM csv_lines GROUP BY file_name, line_no
), fielded AS (
    SELECT *, CASE WHEN regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN [
            CASE WHEN f LIKE '"%' THEN
                replace(regexp_extract(f, '^{_QUOTED_FIELD_PATTERN}$', 1), '""', '"') || regexp_extract(f, '^{_QUOTED_FIELD_PATTERN}$', 2)
            ELSE f END
            FOR f IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)
        ] END AS fields
    FROM lines
), named AS (
    SELECT l.*, h.fields AS names,
        [CASE WHEN f NOT IN ('', 'NaN', 'NA', 'NULL') THEN f END FOR f IN l.fields] AS cells
    FROM fielded l LEFT JOIN (SELECT * FROM fielded WHERE line_no = 1) h USING (file_name)
), texts AS (
    SELECT *,
        cells[list_position(names, 'step')] AS step,
        cells[list_position(names, 'type')] AS txn_type,
        cells[list_position(names, 'amount')] AS amount,
        cells[list_position(names, 'nameOrig')] AS nameorig,
        cells[list_position(names, 'oldbalanceOrg')] AS oldbalanceorg,
        cells[list_position(names, 'newbalanceOrig')] AS newbalanceorig,
        cells[list_position(names, 'nameDest')] AS namedest,
        cells[list_position(names, 'oldbalanceDest')] AS oldbalancedest,
        cells[list_position(names, 'newbalanceDest')] AS newbalancedest,
        cells[list_position(names, 'isFraud')] AS isfraud
    FROM named
), checked AS (
    SELECT *, CASE
        WHEN line_no = 1 THEN 'header'
        WHEN coalesce(line, '') = '' THEN 'blank'
        WHEN names IS NULL OR NOT list_has_all(names, [
            'step', 'type', 'amount', 'nameOrig', 'oldbalanceOrg', 'newbalanceOrig',
            'nameDest', 'oldbalanceDest', 'newbalanceDest', 'isFraud']) THEN 'bad_header'
        WHEN fields IS NULL OR len(fields) != len(names) THEN 'bad_shape'
        WHEN list_bool_or([
            NOT regexp_full_match(f, ' *[+-]?\d+ *') OR try_cast(f AS INTEGER) IS NULL
            FOR f IN [step, isfraud] IF f IS NOT NULL]) THEN 'bad_number'
        WHEN list_bool_or([
            NOT regexp_full_match(f, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            FOR f IN [{", ".join(_MONEY_COLUMNS)}]]) THEN 'bad_number'
        ELSE 'accepted' END AS status
    FROM texts
), accepted AS (
    SELECT * REPLACE (
        try_cast(step AS INTEGER) AS step, try_cast(isfraud AS INTEGER) AS isfraud,
        {", ".join(f"try_cast({name} AS DOUBLE) AS {name}" for name in _MONEY_COLUMNS)})
    FROM (SELECT file_name, line_no, {_TYPED_COLUMNS} FROM checked WHERE status = 'accepted')
)"""

ACCEPTED_LINES = f"WITH {VALIDATED_LINES} SELECT * FROM accepted"

CSV_VALIDATION_REPORT = f"""
WITH {VALIDATED_LINES}
SELECT file_name,
    count(*) FILTER (line_no != 1) AS data_lines,
    count(*) FILTER (status = 'blank') AS blank,
    count(*) FILTER (status = 'bad_header') AS bad_header,
    count(*) FILTER (status = 'bad_shape') AS bad_shape,
    count(*) FILTER (status = 'bad_number') AS bad_number,
    count(*) FILTER (status = 'accepted') AS accepted,
    count(*) FILTER (status = 'accepted' AND list_count([{_TYPED_COLUMNS}]) < 10) AS incomplete,
    (sum(deliveries) - count(*))::BIGINT AS redelivered,
    min(line_no) FILTER (status LIKE 'bad%') AS first_rejected_line
FROM checked GROUP BY file_name"""

FILE_SUMMARY = f"""
WITH {VALIDATED_LINES}
SELECT file_name,
    count(*) FILTER (status = 'accepted') AS accepted,
    count(*) FILTER (status != 'accepted') AS rejected,
    count(*) FILTER (a.isfraud = 1) AS fraud_count,
    coalesce(sum(a.amount), 0) AS amount_sum, min(a.step) AS first_step, max(a.step) AS last_step
FROM checked LEFT JOIN accepted a USING (file_name, line_no)
WHERE status NOT IN ('header', 'blank') GROUP BY file_name"""
