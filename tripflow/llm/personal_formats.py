"""Default personal data (PII) model for corpora without annotations.

Real annotations are themselves personal data and cannot ship with a library. The default model is instead trained
on phrases generated from the format templates below; all of their values are synthetic.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.personal_data import SpanModel, fit_span_model, luhn_sum
from tripflow.llm.shuffles import store

# Format placeholders: # is a digit, N a digit from 2 to 9, L a Luhn check digit, O an octet (0 to 255),
# H a hexadecimal digit and W a word.
FORMATS = {
    "email": (
        "W.W@W.com",
        "W##@W.W.org",
        "W [at] W [dot] com",
        "W(at)W.net",
        "W.W at W dot org",
        "W {at} W.de",
    ),
    "ip": (
        "O.O.O.O",
        "2HHH:HHH:HHHH:HH:HHHH:HHH:HHHH:HHHH",
        "2HHH:HHH::HHHH:HH",
        "fe80::HHHH:HHH:HHHH:HHHH",
    ),
    "card": (
        "4##############L",
        "5### #### #### ###L",
        "4###-####-####-###L",
        "37## ###### ####L",
        "4###.####.####.###L",
    ),
    "phone": (
        "+1 (N##) N##-####",
        "+44 ## #### ####",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0## #### ####",
    ),
    "ssn": ("N##-##-####", "1##-##-####"),
}

# Formats that count as personal data only when preceded by a context keyword.
AMBIGUOUS_FORMATS = {"phone": ("N##N######",), "ssn": ("N## ## ####",)}

# Numbers and names that look like personal data but are not.
HARD_NEGATIVE_FORMATS = (
    *(
        "N###############",
        "####-####-####-####",
        "#### #### ####",
        "978##########",
        "1#########",
        "N##N######",
    ),
    *(
        "3##.O.N##.9##",
        "#.#.####.###",
        "HH:HH:HH:HH:HH:HH",
        "1#:2#:3#",
        "20##-0#-1#",
        "19## 19## 20##",
        "N## ## ####",
    ),
    *(
        "W-N##-N##-####",
        "N##-##-####-W",
        "0.###############",
        "############",
        "N#######",
        "W at W.com",
    ),
)

PREFIXES = {
    "email": ("Email: ", "write to ", "contact "),
    "ip": ("IP ", "login from ", "client address "),
    "card": ("card number ", "Visa ", "payment with "),
    "phone": ("Phone: ", "call me on ", "Tel. "),
    "ssn": ("SSN ", "social security number "),
}
NEGATIVE_PREFIXES = (
    "order ",
    "invoice no. ",
    "serial ",
    "tracking number ",
    "version ",
    "ID: ",
    "part ",
)
NEUTRAL_PREFIXES = ("", "and then ", "it was ", "see\n", "here: ", "in 2019, ")
SUFFIXES = ("", " and more", ". Next", ", or", "\nThanks", ")", " 1234567 units")

_RANDOM_INT_SQL = "pmod(xxhash64(doc_id, place), {})"
_FILL_FORMAT_SQL = f"""array_join(transform(split(format, ''), (mark, place) -> CASE mark
    WHEN '#' THEN string({_RANDOM_INT_SQL.format(10)})
    WHEN 'N' THEN string(2 + {_RANDOM_INT_SQL.format(8)})
    WHEN 'O' THEN string({_RANDOM_INT_SQL.format(256)})
    WHEN 'H' THEN lower(hex({_RANDOM_INT_SQL.format(16)}))
    WHEN 'W' THEN translate(string(100 + {_RANDOM_INT_SQL.format(999_900)}), '0123456789', 'aeinorstlm')
    ELSE mark END), '')"""
_CHECK_DIGIT_SQL = f"""string(pmod(-{luhn_sum("replace(value, 'L', '0')")}, 10))"""


def _cases() -> list[tuple[str, str, tuple[str, ...]]]:
    """Return a ``(kind, format, prefixes)`` tuple for each case. The kind is empty for negative examples."""
    cases = [
        ("", fmt, NEGATIVE_PREFIXES + NEUTRAL_PREFIXES) for fmt in HARD_NEGATIVE_FORMATS
    ]
    for kind, formats in FORMATS.items():
        cases += [(kind, fmt, PREFIXES[kind] + NEUTRAL_PREFIXES) for fmt in formats]
    for kind, formats in AMBIGUOUS_FORMATS.items():
        cases += [(kind, fmt, PREFIXES[kind]) for fmt in formats]
        cases += [
            ("", fmt, NEGATIVE_PREFIXES) for fmt in FORMATS[kind] if fmt[0] not in "+("
        ]
    return cases


def _choose_by_hash(choices: Column, salt: str) -> Column:
    return choices[
        F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.size(choices)).cast("int")
    ]


def generate_annotated_phrases(
    spark: SparkSession, ids: range
) -> tuple[DataFrame, DataFrame]:
    """Generate one synthetic phrase per id. Returns the documents and their personal data annotations."""
    structs = (
        f"struct({kind!r} kind, {fmt!r} format, array{prefixes!r} leads)"
        for kind, fmt, prefixes in _cases()
    )
    cases = F.expr(f"array({', '.join(structs)})")
    phrases = store(
        spark.range(ids.start, ids.stop)
        .toDF("doc_id")
        .select("doc_id", F.inline(F.array(_choose_by_hash(cases, "case"))))
        .withColumns(
            {
                "lead": _choose_by_hash(F.col("leads"), "lead"),
                "value": F.expr(_FILL_FORMAT_SQL),
            }
        )
        .withColumn("value", F.expr(f"replace(value, 'L', {_CHECK_DIGIT_SQL})"))
        .select(
            "doc_id",
            F.concat(
                "lead", "value", _choose_by_hash(F.lit(list(SUFFIXES)), "ending")
            ).alias("text"),
            "kind",
            F.length("lead").alias("start"),
            (F.length("lead") + F.length("value")).alias("end"),
        )
    )
    return phrases.select("doc_id", "text"), phrases.where("kind != ''").drop("text")


def fit_default_model(spark: SparkSession, n_phrases: int = 8000) -> SpanModel:
    """Fit the default model on ``n_phrases`` synthetic phrases. The result is deterministic."""
    return fit_span_model(*generate_annotated_phrases(spark, range(n_phrases)))
