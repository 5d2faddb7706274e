"""Secrets in text, told apart by how widely their values are copied.

Patterns find candidates; a documentation example matches them as well as a
live credential does.  The difference shows in the whole corpus: an example is
copied by many owners, a live credential stays with one.  So the hashes of all
candidate values are counted by distinct documents and owners, and each finding
gets the counts of its value.  Values themselves never leave the scan.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendlens.llm.byte_bpe import small_batches
from vendlens.llm.words import read_table
from vendlens.runtime import cut_lineage

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----")
KEY_END = re.compile(r"-{5,}END [A-Z ]*PRIVATE KEY-----")
#: White space, also as source code and JSON spell it in strings.
BLANK = r"(?:\s|\\[nrt])"
#: Header lines, base64 lines and a shorter last one: a key whose END line is missing.
KEY_BODY = re.compile(
    rf"(?:{BLANK}*+[A-Za-z-]+:\x20[^\r\n\\]*+)*+(?:{BLANK}*+[A-Za-z0-9+/=]{{40,}}+)*+"
    r"(?:(?:\r?\n|\\n)[A-Za-z0-9+/=]++(?=\r?\n|\\n|\Z))?")
#: Kinds in the order in which findings at the same place are listed.
KINDS = ("assign", "access", "hex", "private_key")
BASE_KINDS = KINDS[:3]

FINDINGS = "array<struct<start:int,order:int,kind:string,stop:int,value:string>>"


def private_keys(text: str) -> list[tuple[int, int, str]]:
    """Private keys as (start, stop, body without white space), each through its END line.

    Keys of one type begin alike, so only the whole body tells them apart.
    """
    found = []
    for begin in PRIVATE_KEY.finditer(text):
        rule = text.find("-----", begin.end())
        end = KEY_END.match(text, rule) if rule >= 0 else None
        last = rule if end else KEY_BODY.match(text, begin.end()).end()
        found.append((begin.start(), end.end() if end else last, re.sub(BLANK, "", text[begin.end():last])))
    return found


def find_secrets(text: str) -> list[tuple[int, int, str, int, str]]:
    """Candidates as (start, order of the kind, kind, stop, hash of the value), by place."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ("passw", "secret", "token", "apikey", "api_key")):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    if "PRIVATE KEY" in text:
        found += [(start, 3, stop, body) for start, stop, body in private_keys(text)]
    return [(start, order, KINDS[order], stop, hashlib.sha256(value.encode()).hexdigest()[:32])
            for start, order, stop, value in sorted(found)]


def scan(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """One row per text: doc, owner, findings (start, order, kind, stop, hash of the value); none for null texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("order", pa.int32()), ("kind", pa.string()),
                                   ("stop", pa.int32()), ("value", pa.string())]))
        names = ("start", "order", "kind", "stop", "value")
        for batch in batches:
            for part in small_batches(batch, "text"):
                found = [[dict(zip(names, f)) for f in find_secrets(t or "")] for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc"), part.column("owner"), pa.array(found, kind)],
                                                 ["doc", "owner", "findings"])

    texts = docs.select(F.col(id_col).alias("doc"), F.col(owner_col).alias("owner"), F.col(text_col).alias("text"))
    schema = texts.select("doc", "owner", F.array().cast(FINDINGS).alias("findings")).schema
    return texts.mapInArrow(run, schema)


def value_spread(scanned: DataFrame) -> DataFrame:
    """For each value found in more than one text: distinct texts and distinct owners that hold it.

    Counted in two steps, by owner and then over owners, so that a value that
    very many texts hold is summed up where they are read.
    """
    candidates = scanned.select("doc", "owner", F.explode("findings.value").alias("value")).distinct()
    by_owner = candidates.groupBy("value", "owner").agg(F.count("*").alias("n"))
    return by_owner.groupBy("value").agg(F.sum("n").alias("n_docs"), F.count("*").alias("n_owners")).where("n_docs > 1")


def secret_findings(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                    widely_copied: int = 3) -> DataFrame:
    """Every text with its findings, told apart by ownership.

    Returns the id, ``findings`` in order, and how many of them hold a value of
    ``widely_copied`` owners or more (``n_examples``) or of fewer (``n_live``).
    A null owner counts as one owner.  Exact repeats of a row give one row each.
    """
    scanned = cut_lineage(scan(docs, id_col=id_col, text_col=text_col, owner_col=owner_col)
                          .withColumn("row", F.monotonically_increasing_id()))
    spread = cut_lineage(value_spread(scanned).where(F.col("n_owners") >= widely_copied).select("value"))
    examples = (
        scanned.select("row", F.explode("findings.value").alias("value")).join(spread, "value")
        .groupBy("row").agg(F.count("*").alias("n_examples"))
    )
    counted = scanned.join(examples, "row", "left")
    n = F.coalesce("n_examples", F.lit(0).cast("long"))
    return counted.select(F.col("doc").alias(id_col), "findings", n.alias("n_examples"),
                          (F.size("findings") - n).alias("n_live"))


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.stop)), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, their places, and how many look live."""
    found = secret_findings(read_table(spark, source_dir, "documents"))
    findings = F.col("findings")

    def count(kind: str) -> Column:
        return F.size(F.filter(findings, lambda f: f.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, BASE_KINDS),
        F.sha2(_listed(F.filter(findings, lambda f: f.kind.isin(*BASE_KINDS))), 256).alias("base_sha256"),
        _listed(findings).alias("spans"), "n_live", "n_examples")
