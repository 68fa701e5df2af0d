"""Secrets in texts: known forms, and random strings told apart by Markov models.

Passwords in assignments, access keys and long hexadecimal strings have known
forms.  Other secrets are only random: two character Markov models, one of
random strings and one of ordinary words and identifiers, give every long run
of key characters a log-likelihood ratio.  Both are trained on labelled
samples; :func:`labelled_samples` takes them from the texts themselves, where
the known forms say which strings are secret.

Everything is a column expression, so texts never leave the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinity.llm.samples import drawn

#: Pattern, the group that holds the secret itself and its least length.
KNOWN_FORMS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
#: Runs that may be random strings, if there is a letter in them.
RUN = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = [*KNOWN_FORMS, "random"]

#: A text without a match of this holds nothing that the patterns above find.
_HINT = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]|[a-z0-9+/_=-]{20}"""
)

#: Characters of a run lie between these; a model has a number for every pair.
_FIRST, _LAST = ord("+"), ord("z")
_WIDTH = _LAST - _FIRST + 1
#: Share of a character's chance that does not depend on the one before.
_ANY = 0.2

#: Documents among which labelled samples are sought, about.
SAMPLED_DOCUMENTS = 200_000
#: Digests of each known secret that models learn from, so that few secrets are enough.
DIGESTS = 8
#: Natural logarithm of how much likelier a run must be as a random string.
LEAST_RATIO = 10.0

SPANS = "array<struct<start: int, kind: int, end: int>>"


def _at_least(length: int) -> Callable[[Column], Column]:
    return lambda value: F.length(value) >= length


def _in_alphabets(value: Column) -> Column:
    """Digests of a value in hexadecimal, mixed case, lower case and upper case."""

    def written(salt: int) -> list[Column]:
        digest = F.sha2(F.concat(value, F.lit(str(salt))), 256)
        mixed = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
        plain = F.regexp_replace(mixed, "[+/]", "")
        return [digest, mixed, F.lower(plain), F.upper(plain)]

    return F.array(*[text for salt in range(DIGESTS) for text in written(salt)])


def _as_names(word: Column, following: Column) -> Column:
    """Names such as programs and paths have, made of two words."""
    second = F.coalesce(following, word)
    return F.array(
        F.concat(F.initcap(word), F.initcap(second)),
        F.upper(F.concat_ws("_", word, second)),
        *[F.lower(F.concat_ws(mark, word, second)) for mark in "_-/"],
    )


def labelled_samples(documents: DataFrame, sampled: int = SAMPLED_DOCUMENTS) -> DataFrame:
    """Strings from the texts, as ``value``, and whether they are ``secret``.

    Secrets are what the known forms match, and their digests written in letters
    and digits of several alphabets, as most keys are digests or random bytes
    written so.  Ordinary strings are the other words and identifiers of the same
    texts, and names made of two of them.  They come from about ``sampled`` documents, or all if there are fewer.
    """
    some = documents.where(drawn("text", sampled, documents.count()))
    hinted = some.select(F.when(F.col("text").rlike(_HINT), F.col("text")).alias("text"))
    rest, secret = F.col("text"), []
    for pattern, group, least in KNOWN_FORMS.values():
        values = F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
        secret.append(F.filter(values, _at_least(least)))
        if least < 20:
            rest = F.regexp_replace(rest, pattern, " ")
    words = F.regexp_extract_all(rest, F.lit(r"[A-Za-z0-9+/_=-]{6,}"), F.lit(0))
    known = rf"^(?:{KNOWN_FORMS['access'][0]}|{KNOWN_FORMS['hex'][0]})$"
    ordinary = F.filter(words, lambda x: ~x.rlike(known))
    found = hinted.where("text IS NOT NULL").select(
        F.flatten(F.array(*secret)).alias("secret"), ordinary.alias("ordinary")
    )
    written = F.flatten(F.transform("secret", _in_alphabets))
    named = F.flatten(F.transform("ordinary", lambda w, i: _as_names(w, F.get("ordinary", i + 1))))
    found = found.select(
        F.concat("secret", written).alias("secret"), F.concat("ordinary", named).alias("ordinary")
    )
    labelled = found.where("size(secret) > 0").select(
        F.explode(F.create_map(F.lit(True), "secret", F.lit(False), "ordinary")).alias(
            "secret", "values"
        )
    )
    return labelled.select("secret", F.explode("values").alias("value"))


def train_ratios(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of every pair of characters, from ``value`` and ``secret``.

    The number of the pair (a, b) stands at ``(a - '+') * width + b - '+'``.
    Other characters, nulls and strings of one character do not count, and a pair
    in neither kind of samples says nothing.  Without
    samples of both labels all ratios are 0 and no string looks random.
    """
    pairs = (
        samples.where("secret IS NOT NULL AND length(value) > 1")
        .selectExpr(
            "secret",
            "explode(transform(sequence(1, length(value) - 1), i -> substring(value, i, 2))) AS pair",
        )
        .groupBy("secret", "pair")
        .count()
        .where(F.col("pair").rlike("^[+-z]{2}$"))
    )
    seen = set()
    counts = {label: [0.0] * _WIDTH**2 for label in (True, False)}
    for row in pairs.collect():  # at most two rows for each pair of key characters
        a, b = (ord(c) - _FIRST for c in row["pair"])
        counts[row["secret"]][a * _WIDTH + b] = float(row["count"])
        seen.add(a * _WIDTH + b)
    if not all(map(any, counts.values())):
        return [0.0] * _WIDTH**2
    chances = {}
    for label, pairs in counts.items():
        after = [sum(pairs[b::_WIDTH]) + 1 for b in range(_WIDTH)]
        single = [n / sum(after) for n in after]
        chances[label] = []
        for a in range(_WIDTH):
            row = pairs[a * _WIDTH : (a + 1) * _WIDTH]
            # How often the second character follows any other keeps a rare pair from deciding alone.
            whole = max(sum(row), 1.0)
            chances[label] += [
                (1 - _ANY) * n / whole + _ANY * p for n, p in zip(row, single, strict=True)
            ]
    both = enumerate(zip(chances[True], chances[False], strict=True))
    return [math.log(r / o) if pair in seen else 0.0 for pair, (r, o) in both]


def _spans(kind: int, condition: str) -> str:
    """Spans of a kind whose value ``v`` meets a condition, as SQL.

    Matches and the gaps before them alternate, so their lengths add up to the
    positions.
    """
    start = f"s.at + length(x.gaps_{kind})"
    end = f"{start} + coalesce(length(x.found_{kind}), 0)"
    span = f"named_struct('start', {start}, 'kind', {kind}, 'end', {end})"
    wanted = f"exists(array(x.values_{kind}), v -> {condition})"
    return f"""
        aggregate(
            arrays_zip(gaps_{kind}, found_{kind}, values_{kind}),
            named_struct('at', 0, 'spans', CAST(array() AS {SPANS})),
            (s, x) -> named_struct(
                'at', {end}, 'spans', if({wanted}, concat(s.spans, array({span})), s.spans)
            ),
            s -> s.spans
        )"""


def find_secrets(documents: DataFrame, ratios: list[float]) -> DataFrame:
    """``documents`` with ``secrets``: all spans, by start and then kind.

    A span has ``start`` and ``end`` (exclusive) in characters and ``kind``, a
    position in ``KINDS``.  Matches of a kind do not overlap each other; random
    strings are only those outside the known forms.  Null and empty texts have
    no spans.  A column of that name is replaced.
    """
    others = [c for c in documents.columns if c != "secrets"]
    hinted = documents.select(
        *others, F.when(F.col("text").rlike(_HINT), F.col("text")).alias("_hinted")
    )
    parts = []
    for kind, (pattern, group, _) in enumerate([*KNOWN_FORMS.values(), (RUN, 0, 0)]):
        parts += [
            F.split("_hinted", pattern, -1).alias(f"gaps_{kind}"),
            F.regexp_extract_all("_hinted", F.lit(pattern), F.lit(0)).alias(f"found_{kind}"),
            F.regexp_extract_all("_hinted", F.lit(pattern), F.lit(group)).alias(f"values_{kind}"),
        ]
    numbers = ",".join(f"{r:.3f}" for r in ratios)
    pair = f"(ascii(substring(v, i, 1)) - {_FIRST}) * {_WIDTH} + ascii(substring(v, i + 1, 1)) - {_FIRST}"
    ratio = f"""aggregate(sequence(1, length(v) - 1), 0D,
        (sum, i) -> sum + CAST(split('{numbers}', ',') AS array<double>)[{pair}])"""
    known = [
        _spans(kind, f"length(v) >= {least}")
        for kind, (_, _, least) in enumerate(KNOWN_FORMS.values())
    ]
    random = _spans(len(known), f"v RLIKE '[A-Za-z]' AND {ratio} >= {LEAST_RATIO}")
    return (
        hinted.select(*others, *parts)
        .selectExpr(*_quoted(others), f"concat({', '.join(known)}) AS _known", f"{random} AS _random")
        .selectExpr(
            *_quoted(others),
            f"""coalesce(array_sort(concat(_known, filter(_random, r ->
                NOT exists(_known, k -> k.start < r.end AND r.start < k.end)))),
                CAST(array() AS {SPANS})) AS secrets""",
        )
    )


def _quoted(columns: list[str]) -> list[str]:
    return ["`" + c.replace("`", "``") + "`" for c in columns]


def redact(found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Put ``mark`` in place of all ``secrets`` in the texts, and drop that column.

    Spans that overlap or touch get one mark each time a new one begins after
    the last has ended.
    """
    gap = "substring(text, s.at + 1, x.start - s.at)"
    clean = f"""
        aggregate(secrets, named_struct('done', '', 'at', 0),
            (s, x) -> named_struct(
                'done', if(x.start >= s.at, concat(s.done, {gap}, '{mark}'), s.done),
                'at', greatest(s.at, x.end)
            ),
            s -> concat(s.done, substring(text, s.at + 1))
        )"""
    text = F.when(F.size("secrets") > 0, F.expr(clean)).otherwise(F.col("text"))
    return found.withColumn("text", text).drop("secrets")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of all ``documents``: counts and digest of the known forms, and all spans."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    ratios = train_ratios(labelled_samples(documents))
    names = ", ".join(f"'{kind}'" for kind in KINDS)

    def listed(spans: str) -> Column:
        return F.expr(
            f"array_join(transform({spans}, x ->"
            f" concat_ws(':', array({names})[x.kind], x.start, x.end)), ',')"
        )

    known = f"filter(secrets, x -> x.kind < {len(KNOWN_FORMS)})"
    counts = [
        F.expr(f"CAST(size(filter(secrets, x -> x.kind = {kind})) AS long) AS n_{name}")
        for kind, name in enumerate(KNOWN_FORMS)
    ]
    return find_secrets(documents, ratios).select(
        "doc_id",
        *counts,
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )
