from tests.support.fixtures import (
    empty_dir,
    no_broadcast,
    root,
    scratch,
    spark,
    table,
    untidy_dir,
)

__all__ = [
    "empty_dir",
    "no_broadcast",
    "root",
    "scratch",
    "spark",
    "table",
    "untidy_dir",
]
