"""Key columns and fixed parameters shared by every operator."""

from __future__ import annotations

# A namespace is one application database; a document is identified by its
# namespace and id.
NS = ("appid", "dbname")
KEY = ("appid", "dbname", "id")

# Prefix of replica-local document ids; such documents never enter the feed.
LOCAL_PREFIX = "_local/"

# Page size of the change feed when a request gives none.
DEFAULT_PAGE_LIMIT = 100

# Column order of the revision log and the checkpoints table.
REVSTORE_COLUMNS = ("appid", "dbname", "id", "rev", "global_seq", "last_update")
CHECKPOINT_COLUMNS = ("appid", "dbname", "seq", "checkpoint_ts")
LOCALDOC_COLUMNS = ("appid", "dbname", "id", "rev", "doc")
APP_ROW_COLUMNS = ("appid", "dbname", "collection", "id", "last_update", "doc")


def cols(*names):
    """Flatten tuples and strings of column names into one list."""
    out = []
    for n in names:
        if isinstance(n, (tuple, list)):
            out.extend(n)
        else:
            out.append(n)
    return out
