"""Reference SQL for the ingest queries. Two are omitted because DuckDB cannot decode GBK."""

from buycast.operators.profiles import AGE_BANDS

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_HEADER_FIELDS = ("user_id", "sku_id", "time", "type", "cate")


def _parse_integer_sql(column: str, dtype: str) -> str:
    is_integer = rf"regexp_full_match({column}, '-?[0-9]+(\.0)?')"
    return f"if({is_integer}, try_cast(split_part({column}, '.', 1) AS {dtype}), NULL)"


_VALIDATED_ACTION_LINES = rf"""
WITH split AS (
    SELECT *, if(
        regexp_full_match(line_text || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)+'),
        [if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
         FOR cell IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)],
        NULL) AS cells
    FROM action_csv_lines
), headers AS (
    SELECT file_name, line_text AS header_text, cells AS headings FROM split
    WHERE line_no = 1
      AND {" AND ".join(f"len([h FOR h IN headings IF h = '{name}']) = 1" for name in _HEADER_FIELDS)}
), texts AS (
    SELECT *, {", ".join(f"cells[list_position(headings, '{name}')] AS {name}_text" for name in _HEADER_FIELDS)}
    FROM split LEFT JOIN headers USING (file_name)
), typed AS (
    SELECT *,
        {_parse_integer_sql("user_id_text", "BIGINT")} AS user_id,
        {_parse_integer_sql("sku_id_text", "BIGINT")} AS sku_id,
        if(regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
           AND time_text NOT LIKE '0000%',
           try_strptime(time_text, '%Y-%m-%d %H:%M:%S'), NULL) AS action_time,
        {_parse_integer_sql("type_text", "INT")} AS action_type,
        {_parse_integer_sql("cate_text", "INT")} AS cate
    FROM texts
)
SELECT file_name, line_no, user_id, sku_id, action_time, action_type, cate, CASE
    WHEN line_no = 1 THEN 'header'
    WHEN headings IS NULL THEN 'no_header'
    WHEN line_text = '' THEN 'blank'
    WHEN line_text = header_text THEN 'repeated_header'
    WHEN len(cells) IS DISTINCT FROM len(headings) THEN 'bad_shape'
    WHEN (user_id IS NULL AND user_id_text <> '') OR (sku_id IS NULL AND sku_id_text <> '')
      OR (action_type IS NULL AND type_text <> '') OR (cate IS NULL AND cate_text <> '')
    THEN 'bad_number'
    WHEN action_time IS NULL AND time_text <> '' THEN 'bad_time'
    WHEN '' IN (user_id_text, sku_id_text, time_text, type_text, cate_text) THEN 'incomplete'
    ELSE 'complete' END AS verdict
FROM typed
"""

VALID_ACTION_LINES = f"""
SELECT * EXCLUDE (verdict) FROM ({_VALIDATED_ACTION_LINES}) WHERE verdict IN ('complete', 'incomplete')
"""

LINES_PER_VERDICT = f"""
SELECT file_name, verdict, count(*) AS n_lines, min(line_no) AS first_line_no
FROM ({_VALIDATED_ACTION_LINES}) GROUP BY ALL
"""

TARGET_CATEGORY_LINES = f"""
SELECT user_id, sku_id, action_time, action_type FROM ({VALID_ACTION_LINES}) WHERE cate = 8
"""

TARGET_CATEGORY_LOOKBACK = """
SELECT user_id, sku_id, action_time, action_type FROM user_actions
WHERE cate = 8 AND action_time >= '2016-03-12' AND action_time < '2016-04-11'
"""

ALL_CATEGORY_HISTORY = """
SELECT user_id, sku_id, action_time, action_type, cate FROM user_actions
WHERE action_time >= '2016-02-01' AND action_time < '2016-04-11'
"""

QUALITY_ISSUES_PER_DELIVERY_DATE = """
SELECT received_at::DATE AS received_date, count(*) AS n_rows,
       count(*) - count(user_id) AS null_user, count(*) - count(sku_id) AS null_sku,
       count(*) - count(action_time) AS null_time, count(*) - count(action_type) AS null_type,
       count(*) - count(cate) AS null_cate,
       count(*) FILTER (action_type NOT BETWEEN 1 AND 6) AS unknown_type,
       count(*) FILTER (arrival > 1) AS repeated_rows,
       count(*) FILTER (received_at > action_time + INTERVAL 24 HOUR) AS late_rows,
       count(*) FILTER (action_time > received_at) AS future_rows
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, sku_id, action_time, action_type, cate ORDER BY received_at
    ) AS arrival
    FROM user_actions
) GROUP BY ALL
"""

PROFILE_GAPS_PER_CATEGORY = f"""
SELECT cate, count(DISTINCT a.user_id) AS n_users,
       count(DISTINCT a.user_id) FILTER (p.user_id IS NULL) AS no_profile,
       count(*) FILTER (p.user_id IS NULL) AS no_profile_rows,
       count(DISTINCT p.user_id) FILTER (age IS NULL OR age NOT IN {AGE_BANDS}) AS odd_age,
       count(DISTINCT p.user_id) FILTER (user_lv_cd IS NULL OR user_lv_cd NOT BETWEEN 1 AND 5)
           AS odd_level
FROM user_actions a LEFT JOIN user_profiles p ON a.user_id = p.user_id
WHERE a.user_id IS NOT NULL AND cate IS NOT NULL GROUP BY cate
"""
