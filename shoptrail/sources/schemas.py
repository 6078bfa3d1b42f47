"""The declared columns and types of the input tables."""

_PROFILE_SCHEMA = {
    "username": "string",
    "name": "string",
    "age": "int",
    "professional": "string",
    "city": "string",
    "sex": "string",
}
PROFILE_COLUMNS = tuple(_PROFILE_SCHEMA)

TABLE_SCHEMAS = {
    "user_visit_action": {
        "date": "string",
        "user_id": "bigint",
        "session_id": "string",
        "page_id": "bigint",
        "action_time": "string",
        "search_keyword": "string",
        "click_category_id": "bigint",
        "click_product_id": "bigint",
        "order_category_ids": "string",
        "order_product_ids": "string",
        "pay_category_ids": "string",
        "pay_product_ids": "string",
        "city_id": "bigint",
    },
    "actions": {
        "date": "date",
        "user_id": "bigint",
        "session_id": "string",
        "page_id": "bigint",
        "action_time": "timestamp",
        "search_keyword": "string",
        "click_category_id": "bigint",
        "click_product_id": "bigint",
        "order_category_ids": "array<bigint>",
        "order_product_ids": "array<bigint>",
        "pay_category_ids": "array<bigint>",
        "pay_product_ids": "array<bigint>",
        "city_id": "bigint",
    },
    "user_info": {"user_id": "bigint", **_PROFILE_SCHEMA},
    "user_changes": {
        "change_id": "bigint",
        "changed_at": "timestamp",
        "change_type": "string",
        "user_id": "bigint",
        **_PROFILE_SCHEMA,
    },
    "product_info": {
        "product_id": "bigint",
        "product_name": "string",
        "extend_info": "string",
    },
    "city_info": {
        "city_id": "bigint",
        "city_name": "string",
        "province_id": "bigint",
        "province_name": "string",
        "area": "string",
    },
    "ad_click_log": {
        "message_id": "bigint",
        "received_at": "timestamp",
        "line": "string",
    },
    "ad_click_outbox": {
        "event_time": "timestamp",
        "province": "bigint",
        "city": "bigint",
        "user_id": "bigint",
        "ad_id": "bigint",
    },
    "session_archive": {"record_id": "bigint", "packed": "string"},
    "analysis_tasks": {"task_id": "bigint", "task_params": "string"},
}

# (stored, declared) types that differ but read without loss. A day in a partition folder's name
# is inferred as a date.
_COMPATIBLE_TYPES = {
    ("int", "bigint"),
    ("timestamp_ntz", "timestamp"),
    ("date", "string"),
}


class SchemaMismatch(ValueError):
    """An input table does not have its declared columns and types."""


def get_schema_ddl(table: str) -> str:
    """The declared schema of ``table`` as DDL text."""
    return ", ".join(
        f"{column} {kind}" for column, kind in TABLE_SCHEMAS[table].items()
    )


def validate_schema(table: str, stored: dict[str, str], exact: bool = False) -> None:
    """Raise unless the ``stored`` column types can be read as those declared for ``table``.

    With ``exact``, further columns and merely compatible types are refused too.
    """
    declared = TABLE_SCHEMAS[table]
    problems = []
    for column, kind in declared.items():
        found = stored.get(column, "missing")
        if found != kind and (exact or (found, kind) not in _COMPATIBLE_TYPES):
            problems.append(f"{column} is {found}, expected {kind}")
    if exact:
        problems += [
            f"{column} is not declared" for column in stored if column not in declared
        ]
    if problems:
        raise SchemaMismatch(f"{table}: {'; '.join(problems)}")
