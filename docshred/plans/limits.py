"""Size limits for inferred schemas. A load that exceeds them fails before writing; it never drops data."""

MAX_PATHS = 5_000
MAX_DEPTH = 64
MAX_TABLES = 1_000


class SchemaTooLarge(ValueError):
    """Raised when the documents require more columns, nesting levels or tables than Spark can plan."""


def check_plan_limit(count: int, limit: int, label: str) -> None:
    if count > limit:
        raise SchemaTooLarge(
            f"the documents have {count} {label}, and Spark can plan no more than {limit}"
        )
