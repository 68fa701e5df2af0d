"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby score them.

Emails, IP addresses, payment cards and international phone numbers have a form
of their own and are reported wherever it holds (cards need a Luhn checksum).
Account numbers need a mod-97 checksum.  Local phone numbers and social security
numbers look like any other number, so only words nearby such as "phone" make
them count.

Everything is a column expression, so texts never leave the JVM.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Form(NamedTuple):
    """How one kind of personal data looks.

    ``valid`` is SQL on the match ``v``.  ``near`` and ``against`` are words, in
    lower case, that raise or lower the score of a match close by.
    """

    pattern: str
    valid: str
    score: float
    near: str
    against: str = "order|invoice|version|serial|isbn|factura|pedido|facture|commande|rechnung"


def _digits(at_least: int, at_most: int) -> str:
    return f"length(regexp_replace(v, '[^0-9]', '')) BETWEEN {at_least} AND {at_most}"


#: The Luhn sum of the digits in v: from the right, every second one is doubled.
_LUHN = """
    aggregate(
        split(reverse(regexp_replace(v, '[^0-9]', '')), ''), named_struct('sum', 0, 'twice', 0),
        (s, d) -> named_struct(
            'sum', s.sum + (1 + s.twice) * int(d) - if(s.twice = 1 AND d > '4', 9, 0),
            'twice', 1 - s.twice
        ),
        s -> s.sum
    ) % 10 = 0"""

#: An account number read as one number, country and check digits last, letters as 10 to 35.
_MOD_97 = """
    aggregate(
        split(regexp_replace(concat(substring(v, 5), left(v, 4)), ' ', ''), ''), 0,
        (rest, c) -> if(c > '9', rest * 100 + ascii(c) - 55, rest * 10 + int(c)) % 97
    ) = 1"""

_PARTS = r"forall(split(v, '[.]'), p -> length(ltrim('0', p)) <= 3 AND int(right(p, 3)) <= 255)"

#: Forms whose matches always count.  Possessive repeats and a look behind keep
#: the search linear on long runs; they match what the plain patterns match.
ALWAYS = {
    "email": Form(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        0.8,
        "mail|contact|correo|courriel|write to",
    ),
    "ip": Form(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _PARTS,
        0.6,
        r"\bip\b|address|server|host|login|adresse|direcci",
    ),
    "card": Form(
        r"[0-9](?:[\x20-]?[0-9])++",
        f"if({_digits(13, 19)}, {_LUHN}, false)",
        0.7,
        r"\bcard|visa|credit|tarjeta|\bcarte|karte|\bpay",
    ),
    "phone": Form(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _digits(9, 15),
        0.7,
        r"phone|\bcall\b|mobile|\bfax\b|\btel|t[eé]l[eé]|m[oó]vil|handy",
    ),
}
#: Forms whose matches count from LEAST_SCORE on, outside those above.
SCORED = {
    "account": Form(
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}"
        r"|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        _MOD_97,
        0.8,
        "iban|account|bank|cuenta|compte|konto",
    ),
    "local_phone": Form(
        r"(?<![0-9A-Za-z+.-])\(?[0-9]{2,5}\)?[\x20./-][0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9A-Za-z]|[.-][0-9])",
        _digits(8, 12),
        0.3,
        r"phone|\bcall\b|mobile|\bfax\b|\btel\b|tel[eé]fono|t[eé]l[eé]phone|telefon|m[oó]vil|handy",
    ),
    "social_security": Form(
        r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z]|-[0-9])",
        "left(v, 3) NOT IN ('000', '666') AND v < '9' AND substring(v, 5, 2) <> '00' AND right(v, 4) <> '0000'",
        0.4,
        r"\bssn\b|social security|seguridad social|s[eé]curit[eé] sociale|sozialversicherung",
    ),
}
FORMS = {**ALWAYS, **SCORED}
KINDS = [*FORMS]

#: Words within so many characters before or after a match change its score by STEP.
NEARBY, STEP = 40, 0.2
#: The least score of matches that need words nearby.
LEAST_SCORE = 0.5

SPANS = "array<struct<kind: int, start: int, end: int, score: double>>"

#: A text without a match of this holds no personal data of any kind.
_HINT = r"@|[0-9][^A-Za-z]*[0-9]"


def _text(value: str) -> str:
    return "r'" + value.replace("'", r"\x27") + "'"


def _spans(kind: int, form: Form) -> str:
    """Valid matches of a form with positions and scores, as SQL.

    Matches and the gaps around them alternate: their lengths add up to the
    positions, and the gaps hold the words nearby.
    """
    start = f"s.at + length(x.gaps_{kind})"
    end = f"{start} + length(x.found_{kind})"
    words = f"lower(concat(right(x.gaps_{kind}, {NEARBY}), ' ', left(x.after_{kind}, {NEARBY})))"
    score = (
        f"round({form.score}D + if({words} RLIKE {_text(form.near)}, {STEP}D, 0D)"
        f" - if({words} RLIKE {_text(form.against)}, {STEP}D, 0D), 2)"
    )
    span = f"named_struct('kind', {kind}, 'start', {start}, 'end', {end}, 'score', {score})"
    return f"""
        aggregate(
            arrays_zip(gaps_{kind}, found_{kind}, after_{kind}),
            named_struct('at', 0, 'spans', CAST(array() AS {SPANS})),
            (s, x) -> named_struct(
                'at', {end},
                'spans', if(exists(array(x.found_{kind}), v -> v IS NOT NULL AND {form.valid}),
                    concat(s.spans, array({span})), s.spans)
            ),
            s -> s.spans
        ) AS spans_{kind}"""


def _quoted(columns: list[str]) -> list[str]:
    return ["`" + c.replace("`", "``") + "`" for c in columns]


def find_personal_data(documents: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``documents`` with ``personal_data``: all spans, by kind and then start.

    A span has ``kind``, a position in ``KINDS``, ``start`` and ``end``
    (exclusive) in characters, and ``score``, from 0 to 1.  Matches of a kind
    are the leftmost ones that do not overlap; one that its checksum or length
    rules out is dropped and not tried again from a later character.  Kinds in
    ``SCORED`` also need ``least_score`` and a place outside the others.  Null
    and empty texts have no spans.  A column named ``personal_data`` is
    replaced; all others stay, and so do repeated rows.
    """
    others = [c for c in documents.columns if c != "personal_data"]
    hinted = F.when(F.col("text").rlike(_HINT), F.col("text"))
    rows = documents.select(F.struct(*_quoted(others)).alias("row"), hinted.alias("hinted"))
    parts = []
    for kind, form in enumerate(FORMS.values()):
        parts += [
            F.split("hinted", form.pattern, -1).alias(f"gaps_{kind}"),
            F.regexp_extract_all("hinted", F.lit(form.pattern), F.lit(0)).alias(f"found_{kind}"),
        ]
    after = [f"slice(gaps_{k}, 2, size(found_{k})) AS after_{k}" for k in range(len(FORMS))]
    spans = rows.select("row", *parts).selectExpr("*", *after).selectExpr(
        "row", *[_spans(kind, form) for kind, form in enumerate(FORMS.values())]
    )
    always = ", ".join(f"spans_{k}" for k in range(len(ALWAYS)))
    scored = ", ".join(f"spans_{k}" for k in range(len(ALWAYS), len(FORMS)))
    return spans.selectExpr(
        "row", f"concat({always}) AS always", f"concat({scored}) AS scored"
    ).selectExpr(
        "row.*",
        f"""coalesce(array_sort(concat(always, filter(scored, x -> x.score >= {float(least_score)}D
            AND NOT exists(always, k -> k.start < x.end AND x.start < k.end)))),
            CAST(array() AS {SPANS})) AS personal_data""",
    )


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of all ``documents``: counts and digest of the certain kinds, and all spans."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    names = ", ".join(f"'{kind}'" for kind in KINDS)

    def listed(spans: str) -> Column:
        return F.expr(
            f"array_join(transform({spans}, x ->"
            f" concat_ws(':', array({names})[x.kind], x.start, x.end)), ',')"
        )

    counts = [
        F.expr(f"CAST(size(filter(personal_data, x -> x.kind = {kind})) AS long) AS n_{name}")
        for kind, name in enumerate(ALWAYS)
    ]
    return find_personal_data(documents).select(
        "doc_id",
        *counts,
        F.sha2(listed(f"filter(personal_data, x -> x.kind < {len(ALWAYS)})"), 256).alias("base_sha256"),
        listed("personal_data").alias("spans"),
        F.expr("array_join(transform(personal_data, x -> x.score), ',')").alias("scores"),
    )
