"""Search-index delivery in bulk requests, from every executor in parallel.

Each Spark partition opens one transport and sends its documents in bulk
requests of ``flush_size`` documents (1 = flush after every document).  Items
the index rejects for overload (HTTP 429) are resent with exponential backoff
up to ``max_retries`` times; any other item error fails the task.  A failed
task is retried by Spark, so delivery is at-least-once: give documents an id
column to make replays overwrite instead of adding copies.

Two transports are provided:

* :class:`HttpBulkTransport` speaks the ``_bulk`` NDJSON protocol of
  Elasticsearch-compatible search servers;
* :class:`FolderTransport` stands for a file-backed index: Spark writes the
  accepted documents below its folder, once each, on any shared storage.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import repeat

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopstream.session import ship_package

CONFLICT = 409
OVERLOADED = 429


class BulkIndexError(RuntimeError):
    """An index rejected a document for a reason other than overload."""


@dataclass
class Action:
    """One document to index: ``doc`` is a dict or its JSON text."""
    index: str
    doc: dict | str
    doc_id: str | None = None
    doc_type: str | None = None
    version: int = 0

    def doc_json(self) -> str:
        if isinstance(self.doc, str):
            return self.doc
        return json.dumps(self.doc, ensure_ascii=False)


#: Rows of accepted documents.
ACCEPTED = "_index STRING, _id STRING, _doc STRING, _type STRING, _version BIGINT"


class HttpBulkTransport:
    """POSTs ``_bulk`` requests to the first reachable host."""

    def __init__(self, hosts: list[str], timeout: float = 30.0):
        self.hosts = hosts
        self.timeout = timeout

    def send(self, actions: list[Action]) -> list[tuple[int, str]]:
        lines = []
        for a in actions:
            meta = {"_index": a.index}
            if a.doc_id is not None:
                meta["_id"] = a.doc_id
            if a.version:
                meta["version"] = a.version
                meta["version_type"] = "external_gte"
            if a.doc_type is not None:
                meta["_type"] = a.doc_type
            lines.append(json.dumps({"index": meta}))
            lines.append(a.doc_json())
        body = ("\n".join(lines) + "\n").encode("utf-8")
        last_error: Exception | None = None
        for host in self.hosts:
            req = urllib.request.Request(host.rstrip("/") + "/_bulk", data=body, method="POST",
                                         headers={"Content-Type": "application/x-ndjson"})
            try:
                with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                    reply = json.loads(resp.read())
            except urllib.error.HTTPError as exc:
                if exc.code == OVERLOADED:
                    return [(OVERLOADED, "whole request refused")] * len(actions)
                if exc.code < 500:
                    raise BulkIndexError(f"bulk request refused: {exc}") from exc
                last_error = exc
                continue
            except OSError as exc:
                last_error = exc
                continue
            out = []
            for item in reply.get("items", []):
                result = next(iter(item.values()))
                out.append((int(result.get("status", 500)), str(result.get("error", ""))))
            if len(out) != len(actions):
                raise BulkIndexError(f"{len(actions)} documents sent, {len(out)} answered")
            return out
        raise BulkIndexError(f"no search host reachable: {last_error}")

    def close(self) -> None:
        pass


@dataclass
class FolderTransport:
    """A file-backed index below ``root``, which may be on any storage Spark writes to.

    It accepts every document; Spark then writes the accepted ones.
    """
    root: str

    def send(self, actions: list[Action]) -> list[tuple[int, str]]:
        return [(201, "")] * len(actions)

    def close(self) -> None:
        pass


@dataclass(frozen=True)
class IndexSettings:
    """Where and how documents are delivered."""
    transport: object
    flush_size: int = 1
    max_retries: int = 5
    backoff_seconds: float = 0.05
    doc_type: str | None = None


def deliver(actions: Iterable[Action], transport, flush_size: int = 1,
            max_retries: int = 5, backoff_seconds: float = 0.05) -> int:
    """Send actions in bulk requests; returns the number delivered."""
    delivered = 0
    batch: list[Action] = []

    def flush(pending: list[Action]) -> int:
        size = len(pending)
        attempt = 0
        while pending:
            results = transport.send(pending)
            retry = []
            for action, (status, error) in zip(pending, results):
                if status == OVERLOADED:
                    retry.append(action)
                elif status == CONFLICT and action.version:
                    continue  # the index already holds a newer version
                elif status >= 300:
                    raise BulkIndexError(f"index {action.index} rejected document "
                                         f"{action.doc_id}: {status} {error}")
            if not retry:
                return size
            attempt += 1
            if attempt > max_retries:
                raise BulkIndexError(f"{len(retry)} documents still rejected for "
                                     f"overload after {max_retries} retries")
            time.sleep(backoff_seconds * (2 ** (attempt - 1)))
            pending = retry
        return 0

    for action in actions:
        batch.append(action)
        if len(batch) >= flush_size:
            delivered += flush(batch)
            batch = []
    if batch:
        delivered += flush(batch)
    return delivered


def index_documents(df: DataFrame, settings: IndexSettings, doc_cols: list[str],
                    index: str | None = None, index_col: str | None = None,
                    id_col: str | None = None, version: int = 0) -> int:
    """Deliver each row's ``doc_cols`` as one document; returns the count.

    The index is a fixed name or a per-row column (e.g. a dated index).
    ``version`` (e.g. a streaming batch id) orders rewrites of one document
    id: the index keeps the highest version.  Documents are serialised to
    JSON inside the JVM (``to_json``, nulls written as JSON null); Python
    receives them in Arrow batches (``mapInArrow``) only to frame bulk
    requests, and hands the batches back as they are.  What is the same for
    all documents is added by Spark.  Every partition delivers its own rows;
    only their number reaches the driver.
    """
    if (index is None) == (index_col is None):
        raise ValueError("give exactly one of index and index_col")
    settings_ = settings
    ship_package(df.sparkSession)
    framed = df.select(
        (F.col(id_col).cast("string") if id_col else F.lit(None).cast("string")).alias("_id"),
        F.to_json(F.struct(*[F.col(c) for c in doc_cols]),
                  {"ignoreNullFields": "false"}).alias("_doc"),
        *([F.col(index_col).cast("string").alias("_index")] if index_col else []))

    def run(batches):
        transport = settings_.transport
        try:
            for batch in batches:
                ids, docs, *indexes = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
                deliver([Action(i, d, doc_id, settings_.doc_type, version)
                         for i, doc_id, d in zip(indexes[0] if indexes else repeat(index), ids, docs)],
                        transport, settings_.flush_size, settings_.max_retries, settings_.backoff_seconds)
                yield batch
        finally:
            transport.close()

    accepted = framed.mapInArrow(run, ", ".join(f"{name} STRING" for name in framed.columns))
    if not isinstance(settings.transport, FolderTransport):
        return accepted.count()
    counted = Observation("accepted documents")
    # A fixed index is added last, as a literal, which Spark need not sort by to write one folder for each index.
    (accepted.observe(counted, F.count(F.lit(1)).alias("n"))
     .select("_id", "_doc", F.lit(settings.doc_type).cast("string").alias("_type"),
             F.lit(version).cast("bigint").alias("_version"),
             F.col("_index") if index_col else F.lit(index).alias("_index"))
     .write.mode("append").partitionBy("_index").parquet(settings.transport.root))
    return int(counted.get["n"])


def read_folder_index(spark: SparkSession, root: str, index: str,
                      doc_schema: str) -> DataFrame:
    """Documents a :class:`FolderTransport` index holds.

    Documents with an id are kept once per id, the highest version winning
    (a replay or an update overwrites); documents without one are all kept,
    as a search index would.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        held = spark.read.schema(ACCEPTED).parquet(root).where(F.col("_index") == index)
    else:  # nothing was delivered yet
        held = spark.createDataFrame([], ACCEPTED)
    raw = held.withColumn("doc", F.from_json("_doc", doc_schema))
    with_id = (raw.where(F.col("_id").isNotNull()).groupBy("_id")
               .agg(F.max_by("doc", "_version").alias("doc")))
    without = raw.where(F.col("_id").isNull()).select("_id", "doc")
    return with_id.unionByName(without).select(F.col("_id").alias("doc_id"), "doc.*")
