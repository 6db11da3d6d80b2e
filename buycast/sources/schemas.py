"""Schema definitions for the stored input tables."""

ACTION_COLUMNS = ["user_id", "sku_id", "action_time", "action_type", "cate"]
PROFILE_COLUMNS = ["user_id", "age", "sex", "user_lv_cd"]

ACTIONS = (
    "user_id bigint, sku_id bigint, action_time timestamp_ntz, action_type int, cate int, "
    "received_at timestamp_ntz"
)
PROFILES = "user_id bigint, age string, sex int, user_lv_cd int"

# Raw files archived line by line: action files as text, profile files as undecoded bytes.
ACTION_LINES = "file_name string, line_no bigint, line_text string"
PROFILE_LINES = "file_name string, line_no bigint, line_bytes binary"
