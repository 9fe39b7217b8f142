"""Publishing a relation under a name that every session of the catalog can read."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from chronomart.storage import stored


def publish(df: DataFrame, path: str, view: str, hidden: Sequence[str] = ()) -> str:
    """Store ``df`` in a folder of its own, then point the catalog's view at it in one step; returns the folder.

    The folder's name is ``path`` with a unique ending, so no folder ever holds two copies.  A
    running or failed write never touches the copy that the view names, and readers who
    have begun with the earlier copy finish with it.  Columns named ``hidden`` are stored, but the view leaves them out.
    """
    folder = f"{path}-{uuid.uuid4().hex}"
    stored(df).parquet(folder)
    shown = ", ".join(f"`{c}`" for c in df.columns if c not in hidden)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {shown} FROM parquet.`{folder}`")
    return folder
