"""Column expressions for parsing URLs and object paths."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, substring_index


def id_from_url(url: Column) -> Column:
    """Extract a URL's second-to-last segment as a long, or null unless it is 1 to 18 digits.

    `/move/7/` and `/move/7/?slice=2` return 7, while `/move/7` returns null.
    """
    return regexp_extract(url, r"(?:\A|/)([0-9]{1,18})/[^/]*\z", 1).try_cast("long")


def table_name_from_path(path: Column) -> Column:
    """The last segment of an object path up to its first dot: `a.b/x.snappy.parquet` gives `x`."""
    return substring_index(substring_index(path, "/", -1), ".", 1)


def folder_of_path(path: Column) -> Column:
    """Return everything before a path's last slash, or an empty string if it has no slash."""
    return regexp_replace(path, r"(?:\A|/)[^/]*\z", "")
