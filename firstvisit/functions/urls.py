"""Landing URL reduction and the login/account landing exclusion."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from firstvisit.spec import DEFAULT_SPEC, ReportSpec

# Scheme (lower-case http or https), a non-empty host, then path and query up to '#'.
LANDING_PATH_PATTERN = r"^https?://[^/#?]+([^#]*)"


def landing_path(url: Column | str) -> Column:
    """Path plus query of a page URL, without decoding; '' for NULL or host-less URLs."""
    url = F.col(url) if isinstance(url, str) else url
    return F.coalesce(F.regexp_extract(url, LANDING_PATH_PATTERN, 1), F.lit(""))


def is_excluded_landing(path: Column | str, spec: ReportSpec = DEFAULT_SPEC) -> Column:
    """True when the whole path (case-sensitive) is an excluded page or starts with an excluded prefix."""
    path = F.col(path) if isinstance(path, str) else path
    conditions = [path.isin(list(spec.excluded_paths))] + [path.startswith(p) for p in spec.excluded_prefixes]
    return F.coalesce(reduce(lambda a, b: a | b, conditions), F.lit(False))
