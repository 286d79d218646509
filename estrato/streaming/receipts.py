"""The inbox of the event feed, from which the streaming jobs read.

A file stream reads each file once, so rows added to a file it knows would be lost. Each call of
``receive`` therefore copies what the feed has gained into a new folder, a receipt, named after the
last ``seq`` in it. A receipt counts once its write has committed. What an interrupted call leaves
behind is ignored, and the next call copies those deliveries again."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrato.sources.files import child, list_folder, touch

#: Deliveries per file, so that a micro-batch of a few files stays small.
RECORDS_PER_FILE = 2_000_000
_NAME = re.compile(r"until-(-?\d+|none)-\w+$")
_WRITTEN, _READ = "_SUCCESS", "_READ"


@dataclass(frozen=True)
class Receipt:
    """A whole folder of deliveries and the last ``seq`` in it; None if it has no deliveries."""

    last: int | None
    path: str


def receipts(spark: SparkSession, inbox: str, unread: bool = False) -> list[Receipt]:
    """The whole receipts of an inbox in order of ``seq``, or only those not marked as read."""
    found = []
    for status in list_folder(spark, inbox):
        name = _NAME.match(status.getPath().getName())
        if name and status.isDirectory():
            path = status.getPath().toString()
            if child(spark, path, _WRITTEN) and not (unread and child(spark, path, _READ)):
                found.append(Receipt(None if name[1] == "none" else int(name[1]), path))
    return sorted(found, key=lambda r: (r.last is not None, r.last or 0))


def receive(spark: SparkSession, feed: DataFrame, inbox: str, days: int | None = None) -> list[Receipt]:
    """Copy the deliveries after the last one received into the inbox; returns the unread receipts.

    With ``days``, deliveries that arrived within the same so many days share a receipt, and earlier ones
    are written first. An empty feed gives one empty receipt."""
    known = receipts(spark, inbox)
    last = max((r.last for r in known if r.last is not None), default=None)
    new = feed if last is None else feed.filter(F.col("seq") > last)
    period = F.lit("all") if days is None else F.floor(F.unix_micros("arrival_ts") / F.lit(days * 86_400_000_000))
    ends = sorted(r["last"] for r in new.groupBy(period).agg(F.max("seq").alias("last")).collect())
    for end in ends or ([] if known else [None]):
        part = new if end is None else new.filter(F.col("seq") <= end)
        if last is not None:
            part = part.filter(F.col("seq") > last)
        name = f"until-{'none' if end is None else end}-{uuid.uuid4().hex[:12]}"
        part.write.option("maxRecordsPerFile", RECORDS_PER_FILE).parquet(f"{inbox}/{name}")
        last = end
    return receipts(spark, inbox, unread=True)


def mark_read(spark: SparkSession, read: list[Receipt]) -> None:
    """Note that a stream has stored everything in these receipts, so that later runs need not list them."""
    for receipt in read:
        touch(spark, f"{receipt.path}/{_READ}")
