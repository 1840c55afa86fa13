"""Pseudonymize PII and secrets by replacing them with realistic surrogates.

Placeholders such as ``<EMAIL>`` teach a model to generate placeholders. A surrogate preserves the
kind, script, gender and format of the original. Each value maps to the same surrogate across the
corpus, regardless of case or punctuation, and distinct values never share a surrogate.

Only the mentions are shuffled to choose surrogates, and only texts with a mention are rewritten.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    element_at,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    upper,
    when,
    zip_with,
)

from tablewright.llm import pii_patterns as patterns
from tablewright.llm.components import join_groups
from tablewright.llm.expressions import let
from tablewright.llm.surrogates import choose_surrogates
from tablewright.operators.joins import with_group_values
from tablewright.plans.barrier import with_column_once
from tablewright.plans.workspace import materialize

_PII_VALUE_PATTERN = "|".join(
    [*(kind.pattern for kind in patterns.PII_KINDS), patterns.GENERIC_SECRET]
)


def replace_personal_data(
    docs: DataFrame, key: str, spans: str | None = "pii"
) -> DataFrame:
    """Replace PII in ``text`` with surrogates and list their positions in the column ``spans``.

    Detects email, IP and MAC addresses; phone, card, bank account and social security numbers;
    access keys and passwords; and names in Latin, Cyrillic or Greek script that follow a title or
    begin with a common given name. Later partial mentions of such a name in the same text are
    replaced consistently. Card and account surrogates have valid check digits. ``key`` must be kept
    secret: without it, nobody can test which value a surrogate represents.

    Each span has the ``kind``, the ``surrogate`` and its zero-based ``start`` in code points. An
    existing column named by ``spans`` is overwritten; pass None to omit the list. Texts without
    PII, including null and empty texts, are returned unchanged with an empty list. Long texts are
    scanned in full. All rows, including duplicates, and all other columns are preserved. Empty
    input produces an empty result.
    """
    if not key:
        raise ValueError("the key must not be empty")
    mentions = materialize(_extract_mentions(docs))
    surrogates = choose_surrogates(mentions.select("entity.*"), key)
    by_entity = surrogates.select(struct("kind", "value").alias("entity"), "surrogate")
    formatted = when(col("entity.kind") == "ipv4", col("surrogate")).otherwise(
        _apply_original_format(col("body"), col("surrogate"))
    )
    edit = struct(
        "pos", "entity.kind", concat("prefix", formatted, "suffix").alias("surrogate")
    )
    edits = (
        join_groups(mentions, by_entity, "entity")
        .select("digest", edit.alias("edit"), "body")
        .groupBy("digest")
        .agg(
            sort_array(collect_list("edit")).alias("edits"),
            collect_set(when(col("edit.kind") == "name", col("body"))).alias("names"),
        )
    )

    base_docs = docs.drop(spans) if spans else docs
    rows = base_docs.select(_text_digest(), struct("*").alias("row"))
    gaps = when(
        col("edits").isNotNull(), split("row.text", _build_pii_pattern(col("names")))
    )
    segments = zip_with(
        "gaps", "edits.surrogate", lambda gap, surrogate: concat_ws("", gap, surrogate)
    )
    text = coalesce(array_join(segments, ""), "row.text")
    return (
        with_group_values(rows, edits, ["digest"])
        .withColumn("gaps", gaps)
        .withColumn("row", col("row").withField("text", text))
        .select("row.*", *([_surrogate_spans().alias(spans)] if spans else []))
    )


def _text_digest() -> Column:
    return unhex(sha2("text", 256)).alias("digest")


def _build_pii_pattern(names: Column | None = None) -> Column:
    """Build a regex that matches every PII value and, if given, the person ``names``."""
    opening = f"{patterns.WORD_START}(?:{_PII_VALUE_PATTERN}"
    closing = f"){patterns.WORD_END}"
    if names is None:
        return lit(opening + closing)
    return concat(concat_ws("|", lit(opening), sort_array(names)), lit(closing))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text and mention, with its ``entity``, prefix, body and suffix."""
    full_names = array_join(regexp_extract_all("text", lit(patterns.PERSON), 0), " ")
    name_words = regexp_extract_all(full_names, lit(r"\p{L}{2,}"), 0)

    def extract_and_classify(names: Column) -> Column:
        without_names = regexp_extract_all("text", _build_pii_pattern(), 0)
        with_names = regexp_extract_all("text", _build_pii_pattern(names), 0)
        matches = when(size(names) == 0, without_names).otherwise(with_names)
        return transform(
            matches,
            lambda x: struct(
                x.alias("mention"), _classify_mention(x, names).alias("kind")
            ),
        )

    mentions = let(array_except(name_words, lit(patterns.TITLES)), extract_and_classify)
    mention = col("mention")
    kind = col("kind")
    body = col("body")
    prefix = suffix = lit("")
    for pii_kind in patterns.PII_KINDS:
        if pii_kind.prefix:
            affix = regexp_extract(mention, f"^(?:{pii_kind.prefix})", 0)
            prefix = when(kind == pii_kind.name, affix).otherwise(prefix)
        if pii_kind.suffix:
            affix = regexp_extract(mention, f"(?:{pii_kind.suffix})$", 0)
            suffix = when(kind == pii_kind.name, affix).otherwise(suffix)
    body_length = F.length(mention) - F.length("prefix") - F.length("suffix")
    normalized = regexp_replace(lower(body), patterns.NOT_LETTER_OR_DIGIT, "")
    entity = struct(
        kind, when(kind == "ipv4", body).otherwise(normalized).alias("value")
    )
    return (
        with_column_once(docs.select("text"), "found", mentions)
        .filter(size("found") > 0)
        .select(_text_digest(), posexplode("found"))
        .distinct()
        .select("digest", "pos", "col.*")
        .withColumns({"prefix": prefix, "suffix": suffix})
        .withColumn("body", substring(mention, F.length("prefix") + 1, body_length))
        .select("digest", "pos", entity.alias("entity"), "prefix", body, "suffix")
    )


def _classify_mention(mention: Column, names: Column) -> Column:
    kind = when(array_contains(names, mention), "name")
    for pii_kind in patterns.PII_KINDS:
        kind = kind.when(mention.rlike(f"^(?:{pii_kind.pattern})$"), pii_kind.name)
    return kind.otherwise("secret")


def _apply_original_format(original: Column, surrogate: Column) -> Column:
    """Format ``surrogate`` with the separators and letter case of ``original``."""

    def match_case(template: Column, text: Column) -> Column:
        return when(template.rlike(r"^\P{Ll}*\p{Lu}\P{Ll}*$"), upper(text)).otherwise(
            text
        )

    def with_index(character: Column, index: Column) -> Column:
        return struct(index.alias("index"), character.alias("character"))

    def is_separator(char: Column) -> Column:
        return char["character"].rlike(patterns.NOT_LETTER_OR_DIGIT)

    def replace_char(char: Column, replacement: Column) -> Column:
        return with_index(match_case(char["character"], replacement), char["index"])

    indexed_chars = transform(split(original, ""), with_index)

    def fill_slots(slots: Column) -> Column:
        filled = zip_with(
            slots, F.slice(split(surrogate, ""), 1, size(slots)), replace_char
        )
        sorted_chars = sort_array(concat(filled, F.filter(indexed_chars, is_separator)))
        remainder = substr(surrogate, size(slots) + 1)
        cased_remainder = when(remainder != "", match_case(original, remainder))
        return concat_ws("", sorted_chars["character"], cased_remainder)

    return let(F.filter(indexed_chars, lambda char: ~is_separator(char)), fill_slots)


def _surrogate_spans() -> Column:
    """Compute the span of each surrogate in the rewritten text."""

    def append_end_offset(ends: Column, length: Column) -> Column:
        return array_append(ends, element_at(ends, -1) + length)

    def build_span(edit: Column, end: Column) -> Column:
        surrogate = edit["surrogate"]
        start = end - F.length(surrogate)
        return struct(
            edit["kind"].alias("kind"),
            start.alias("start"),
            surrogate.alias("surrogate"),
        )

    lengths = transform(
        "edits",
        lambda edit, index: F.length(col("gaps")[index]) + F.length(edit["surrogate"]),
    )
    ends = F.slice(
        aggregate(lengths, array(lit(0)), append_end_offset), 2, size("edits")
    )
    return coalesce(zip_with("edits", ends, build_span), array())
