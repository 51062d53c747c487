"""Redact personal identifiers (PII) and the terms that would allow re-identification.

Follows Sánchez and Batet, "C-sanitized" (2016). An identifier ``c`` has information content
``-log p(c)``, and a co-occurring term ``t`` discloses their pointwise mutual information (PMI),
``log p(c, t) / (p(c) p(t))``. The term's *disclosure* is the ratio of PMI to information content:
0 for an independent term, 1 for one that never appears without the identifier, such as its owner's
rare name. Probabilities are document frequencies as a fraction of the corpus.

Uses only the DataFrame API. Only texts that contain an identifier are shuffled, and duplicates are
processed once. Joins on text, identifier or term are salted to handle skew, since a single key may
appear in much of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    explode,
    first,
    format_string,
    least,
    lit,
    ln,
    regexp_extract_all,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from estiva.functions.columns import evaluate_once
from estiva.llm.corpus import DIGEST_COLUMNS, digest, select_id_and_text
from estiva.llm.identifiers import IDENTIFIERS, EntityType, find_spans, contains_entity
from estiva.operators.joins import salted_join
from estiva.session import materialize, scratch_space

TERM = EntityType("term", r"[\p{L}\p{M}\p{N}]++")
REMOVED = "[REMOVED]"

_SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int,replacement:string>>"
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def stem(term: Column) -> Column:
    """Generalise a term to its first three characters plus ``*``, as in postal code masking."""
    return concat(substring(term, 1, 3), lit("*"))


@dataclass(frozen=True)
class RedactionPolicy:
    """The entity types to redact and the disclosure limit for co-occurring terms.

    A term *reveals* an identifier if its disclosure reaches ``max_disclosure`` and they co-occur in
    at least ``min_texts`` distinct texts; fewer co-occurrences are treated as chance. The term is
    then replaced by the result of ``generalise``, which may be a taxonomy lookup, or removed if
    that result is null or also reveals the identifier. Extend ``kinds`` to redact more entity
    types, such as names.
    """

    kinds: tuple[EntityType, ...] = IDENTIFIERS
    max_disclosure: float = 0.9
    min_texts: int = 3
    generalise: Callable[[Column], Column] = stem


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Redact each row's text and return ``(doc_id, text, spans)``.

    ``spans`` lists ``(kind, start, end, replacement)`` with offsets into the original text, sorted
    by start and then by the order of ``policy.kinds``. Identifiers are replaced by a placeholder
    for their kind, such as ``[EMAIL]``. Kind ``term`` marks each occurrence of a term that reveals
    an identifier in the same text, unless it starts inside an identifier. Terms are runs of letters
    and digits, matched case-insensitively.

    Texts without an identifier, including null and empty ones, are returned unchanged with no
    spans. Null and duplicate ids are passed through, and every row counts as a document. Other
    columns are ignored, and empty input gives an empty result. Texts are never truncated.
    """
    corpus = select_id_and_text(docs, id_col, text_col)
    has_pii = contains_entity(col("text"), policy.kinds)
    with scratch_space(docs.sparkSession) as keep:
        pii_docs = materialize(
            corpus.where(has_pii).select("doc_id", *digest("text"), "text")
        )
        texts = materialize(
            pii_docs.groupBy(*DIGEST_COLUMNS).agg(
                first("text").alias("text"), count("*").alias("copies")
            )
        )
        pii_spans = materialize(find_spans(texts, policy.kinds))
        revealing_terms = materialize(
            _find_revealing_terms(corpus, texts, pii_spans, policy)
        )
        redacted_texts = materialize(
            texts.join(
                _collect_spans(texts, pii_spans, revealing_terms, policy),
                DIGEST_COLUMNS,
            ).select(
                *DIGEST_COLUMNS,
                _replace_spans().alias("text"),
                col("spans.span").alias("spans"),
            )
        )
        redacted_docs = keep(
            salted_join(pii_docs.drop("text"), redacted_texts, DIGEST_COLUMNS).drop(
                *DIGEST_COLUMNS
            )
        )
    return redacted_docs.union(
        corpus.where(~has_pii).withColumn("spans", array().cast(_SPANS_SCHEMA))
    )


def _extract_terms(text: Column) -> Column:
    raw_terms = array_distinct(regexp_extract_all(text, lit(TERM.pattern), 0))
    return array_distinct(transform(raw_terms, lambda term: TERM.canonical(term)))


def _explode_terms(policy: RedactionPolicy) -> Column:
    """Explode the text into one row per distinct ``term``, including generalised terms."""
    all_terms = evaluate_once(
        _extract_terms(col("text")),
        lambda terms: array_union(
            terms, transform(terms, lambda t: policy.generalise(t))
        ),
    )
    return explode(all_terms).alias("term")


def _group_cooccurring_identifiers(
    texts: DataFrame, pii_spans: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return ``(*DIGEST_COLUMNS, circle, n_circle)`` for identifiers that meet ``min_texts``.

    Identifiers that occur in exactly the same texts have the same statistics, so they are grouped:
    ``circle`` is the group key and ``n_circle`` its document count. This keeps a directory page as
    cheap to process as a page with a single address.
    """
    mentions = materialize(
        pii_spans.select(*DIGEST_COLUMNS, "kind", "value")
        .distinct()
        .join(texts.drop("text"), DIGEST_COLUMNS)
    )
    identifiers = materialize(
        mentions.groupBy("kind", "value")
        .agg(
            bit_xor(DIGEST_COLUMNS[0]).alias("circle"),
            F.sum("copies").alias("n_circle"),
            count("*").alias("n_texts"),
        )
        .where(col("n_texts") >= policy.min_texts)
    )
    eligible_mentions = salted_join(mentions, identifiers, ["kind", "value"])
    return materialize(
        eligible_mentions.select(*DIGEST_COLUMNS, "circle", "n_circle").distinct()
    )


def _find_revealing_terms(
    corpus: DataFrame, texts: DataFrame, pii_spans: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Find the terms and generalisations that reveal each text's identifiers.

    Returns ``(*DIGEST_COLUMNS, term)``.
    """
    n_documents = corpus.count()

    def is_revealing(n_cooccurrences: Column) -> Column:
        information = ln(n_documents / col("n_circle"))
        pmi = information + ln(n_cooccurrences / col("n_term"))
        return (information > 0) & (pmi >= policy.max_disclosure * information)

    doc_frequencies = materialize(
        corpus.select(_explode_terms(policy))
        .groupBy("term")
        .agg(count("*").alias("n_term"))
        .where(col("n_term") >= policy.min_texts)
    )
    pii_groups = _group_cooccurring_identifiers(texts, pii_spans, policy)
    terms = texts.join(pii_groups, DIGEST_COLUMNS, "semi").select(
        *DIGEST_COLUMNS, "copies", _explode_terms(policy)
    )
    # Prune early: most terms are too common to be revealing even at the maximum co-occurrence.
    cooccurrences = materialize(
        salted_join(terms, doc_frequencies, ["term"])
        .join(pii_groups, DIGEST_COLUMNS)
        .where(is_revealing(least("n_circle", "n_term")))
    )
    revealing_pairs = materialize(
        cooccurrences.groupBy("circle", "n_circle", "term", "n_term")
        .agg(F.sum("copies").alias("n_together"), count("*").alias("n_texts"))
        .where((col("n_texts") >= policy.min_texts) & is_revealing(col("n_together")))
    )
    return (
        cooccurrences.join(revealing_pairs, ["circle", "term"], "semi")
        .select(*DIGEST_COLUMNS, "term")
        .distinct()
    )


def _collect_spans(
    texts: DataFrame,
    pii_spans: DataFrame,
    revealing_terms: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return ``(*DIGEST_COLUMNS, spans)`` with the sorted spans to redact in each text.

    Each entry holds the ``span`` and ``covered``, the maximum end offset of the preceding spans.
    """
    blocked_terms = revealing_terms.toDF(*DIGEST_COLUMNS, "broader").withColumn(
        "replacement", lit(REMOVED)
    )
    terms = (
        find_spans(texts.join(revealing_terms, DIGEST_COLUMNS, "semi"), (TERM,))
        .join(
            revealing_terms.toDF(*DIGEST_COLUMNS, "value"),
            [*DIGEST_COLUMNS, "value"],
            "semi",
        )
        .withColumn("broader", policy.generalise(col("value")))
        .join(blocked_terms, [*DIGEST_COLUMNS, "broader"], "left")
        .withColumn("replacement", coalesce("replacement", "broader", lit(REMOVED)))
    )
    identifiers = pii_spans.withColumn(
        "replacement", format_string("[%s]", upper("kind"))
    )
    rank = array_position(
        lit([kind.name for kind in (*policy.kinds, TERM)]), col("kind")
    )
    span_window = Window.partitionBy(*DIGEST_COLUMNS).orderBy("start", "rank")
    preceding_window = span_window.rowsBetween(Window.unboundedPreceding, -1)
    is_term = col("kind") == TERM.name

    def max_preceding_end(ends: Column) -> Column:
        return coalesce(F.max(ends).over(preceding_window), lit(0))

    span = struct("kind", "start", "end", "replacement").alias("span")
    entry = struct("start", "rank", "covered", span)
    return (
        identifiers.unionByName(terms.drop("broader"))
        .withColumn("rank", rank)
        .withColumn("covered", max_preceding_end(when(~is_term, col("end"))))
        .where(~is_term | (col("start") >= col("covered")))
        .withColumn("covered", max_preceding_end(col("end")))
        .groupBy(*DIGEST_COLUMNS)
        .agg(sort_array(collect_list(entry)).alias("spans"))
    )


def _replace_spans() -> Column:
    """Replace the spans in the text, using fixed-width UTF-32 for constant-time indexing."""

    def apply_replacements(utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            segment = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def replace_span(entry: Column) -> Column:
            span = entry["span"]
            previous_end = entry["covered"]
            segment = concat(
                decode_slice(previous_end, span["start"]), span["replacement"]
            )
            return when(span["end"] > previous_end, segment)

        return array_join(transform("spans", replace_span), "")

    suffix = substr("text", array_max("spans.span.end") + 1)
    return concat(evaluate_once(encode("text", "UTF-32"), apply_replacements), suffix)
