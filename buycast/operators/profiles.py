"""User profile category codes, one-hot encoding and upserts."""

from pyspark.sql import DataFrame

from buycast.errors import DuplicateKeyError
from buycast.sources.schemas import PROFILE_COLUMNS

# Age bands as they appear in the source data, ordered by code (0 to 6); "-1" means not provided.
AGE_BANDS = ("-1", "15岁以下", "16-25岁", "26-35岁", "36-45岁", "46-55岁", "56岁以上")

# Category codes to one-hot encode for each profile field.
PROFILE_CODES = {
    "age": tuple(range(len(AGE_BANDS))),
    "sex": (0, 1, 2),
    "user_lv_cd": (1, 2, 3, 4, 5),
}


def profile_code_sql(field: str) -> str:
    """Return SQL for a field's code, which is null unless the value exactly matches a category."""
    if field == "age":
        branches = " ".join(
            f"WHEN '{band}' THEN {code}" for code, band in enumerate(AGE_BANDS)
        )
        return f"CASE age {branches} END"
    return f"if({field} IN {PROFILE_CODES[field]}, {field}, NULL)"


def get_one_hot_column_names(*fields: str) -> list[str]:
    return [f"{field}_{code}" for field in fields for code in PROFILE_CODES[field]]


def one_hot_encode_profiles(profiles: DataFrame) -> DataFrame:
    """One-hot encode the profile fields. Null or unknown values are encoded as all zeros."""
    encoded = profiles.selectExpr(
        "user_id", *(f"{profile_code_sql(f)} AS {f}" for f in PROFILE_CODES)
    )
    return encoded.selectExpr(
        "user_id",
        *(
            f"int({field} <=> {code}) AS {field}_{code}"
            for field, codes in PROFILE_CODES.items()
            for code in codes
        ),
    )


def require_unique_users(profiles: DataFrame) -> None:
    """Raise ``DuplicateKeyError`` if any user has more than one profile."""
    duplicates = profiles.groupBy("user_id").count().filter("count > 1")
    n_users, example_id = duplicates.selectExpr("count(*)", "min(user_id)").first()
    if n_users:
        raise DuplicateKeyError(
            f"{n_users} users have several profiles, for example {example_id}"
        )


def merge_profiles(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming profiles by ``user_id``, replacing entire rows, and add ``change_kind``.

    ``change_kind`` is ``inserted``, ``updated``, ``unchanged``, or ``kept`` for users absent from
    ``incoming``.
    """
    fields = PROFILE_COLUMNS[1:]
    struct_sql = f"struct({', '.join(fields)})"
    return (
        existing.selectExpr("user_id", f"{struct_sql} AS old")
        .join(incoming.selectExpr("user_id", f"{struct_sql} AS new"), "user_id", "full")
        .selectExpr(
            "user_id",
            *(f"coalesce(new, old).{field} AS {field}" for field in fields),
            """CASE WHEN old IS NULL THEN 'inserted'
                    WHEN new IS NULL THEN 'kept'
                    WHEN old <=> new THEN 'unchanged'
                    ELSE 'updated' END AS change_kind""",
        )
    )
