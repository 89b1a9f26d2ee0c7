"""Built-in training data for the PII detector. The sentences are synthetic because real PII cannot be distributed."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    inline,
    length,
    lit,
    pmod,
    replace,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from tabwright.llm.pii_candidates import NEGATIVE_KEYWORDS, CONTEXT_KEYWORDS, luhn_sum

# Evidence scores for formats. A context keyword adds 1, a negative keyword subtracts 1, and a positive total means PII.
_SURE, _LIKELY, _OPEN, _HARMLESS = 2, 1, 0, -1

# Templates for PII and hard negatives. Placeholders are the keys of _ALPHABETS, plus L for a valid Luhn check digit
# and X for an invalid one.
_ALPHABETS = {
    "#": digits,
    "%": "23456789",
    "~": ascii_lowercase,
    "^": "0123456789abcdef",
}
_FORMATS = {
    ("email", _SURE): [
        *(
            "~~~~~.~~~~@~~~~~~.com",
            "~~~~~~.##@~~~~#.~~~~~~~.org",
            "~~~~~ @ ~~~~~~.net",
            "~~~~~~##(at)~~~~~.de",
        ),
        *(
            "~~~~ [at] ~~~~~~~ [dot] com",
            "~~~.~~~~~[at]~~~~[.]org",
            "~~~~~ at ~~~~~~~ dot com",
        ),
    ],
    ("email", _OPEN): ["~~~~ at ~~~~~~~.com", "~~~~~~~~~ at ~~~.~~~~~.org"],
    ("email", _HARMLESS): [
        *(
            "~~~~ at #.##",
            "%# @ #.##",
            "~~~~~~ at ~~~~~.##",
            "~~~~~ at 1##.%#.1##.%#",
            "~~~ at ~~~~~~.##@~~~~",
        ),
        "~~~~~~~~ at ~~~~.~~~~@~~~~",
    ],
    ("ip", _SURE): [
        *(
            "2001:^^^:^^^^:^^^^:^^^^:^^^^:^^^:^^^^",
            "2^^^:^^^^:^^::^^^^:^",
            "fe80::^^^^:^^^:^^^^:^^^^",
            "2001:^^^::^^",
        ),
        *("1##[.]%#[.]1##[.]%#", "%#.1##.#[.]1##", "%# dot 1## dot %# dot #"),
    ],
    ("ip", _LIKELY): [
        "1##.%#.1##.%#",
        "%#.1##.1##.1##",
        "%#.%#.%#.%#",
        "%#.%#.1##.1##",
        "1#.#.#.%#",
    ],
    ("ip", _HARMLESS): [
        "1#:%#:%#",
        "#:##:##:###",
        "~^^::^~~",
        "#.#.#.#.#.###",
        "9##.%##.8##.%##",
        "%#.7##.###.###",
    ],
    ("card", _LIKELY): [
        *(
            "4##############L",
            "5### #### #### ###L",
            "4###-####-####-###L",
            "4###.####.####.###L",
        ),
        *("5###_####_####_###L", "4###/####/####/###L"),
    ],
    ("card", _OPEN): ["4###########L", "4### #### #### ###X"],
    ("card", _HARMLESS): [
        "%##############X",
        "1###########X",
        "19## 19## 20## 20#X",
        "%###.####.####.###X",
    ],
    ("phone", _SURE): [
        "(%##) %##-####",
        "(%##)%##-####",
        "+1 (%##) %##-####",
        "+%# %# #### ####",
        "+%#-%##-#######",
    ],
    ("phone", _LIKELY): [
        *(
            "%##-%##-####",
            "%##.%##.####",
            "1-%##-%##-####",
            "0%# #### ####",
            "0% ## ## ## ##",
            "(0%#) #######",
        ),
        *("0%##/#######", "00%# %## #######"),
    ],
    ("phone", _OPEN): [
        "%#########",
        "%## %## ####",
        "%##-####",
        "%## ### ###",
        "0%#########",
    ],
    ("phone", _HARMLESS): [
        *(
            "20##-0%-1#",
            "1#.0%.19##",
            "0%/1#/20##",
            "0%.1#.20##",
            "20##-0%-1# 1#:%#",
            "19##-20##",
            "(19##-20##)",
        ),
        *(
            "% ### ###",
            "%###.####",
            "0.#########",
            "978-#-###-#####-#",
            "%####-####",
            "%######",
            "%# %# %# %# %#",
        ),
        *(
            "~^^^#######~^^^^^^",
            "0#########~^^^^^^^",
            "^^^^^~0##########",
            "^" * 40,
            "$%##.###.###",
        ),
    ],
}
_CONNECTORS = (" ", ": ", " is ", " no. ", " me on ", " = ")
_ENDINGS = ("", ".", " and so on", ", then", ". Next", "\n", "!")


def _random_index(salt: str, n_options: int | Column, *extra_keys: Column) -> Column:
    return pmod(xxhash64("doc_id", lit(salt), *extra_keys), lit(n_options)).cast("int")


def _random_choice(salt: str, options: Sequence[str]) -> Column:
    return lit(list(options))[_random_index(salt, len(options))]


def _fill_template(template: Column) -> Column:
    def fill_placeholder(symbol: Column, index: Column) -> Column:
        alphabet = coalesce(
            *(
                when(symbol == placeholder, chars)
                for placeholder, chars in _ALPHABETS.items()
            ),
            symbol,
        )
        return substr(
            alphabet,
            _random_index("character", length(alphabet), template, index) + 1,
            lit(1),
        )

    return array_join(transform(split(template, ""), fill_placeholder), "")


def generate_example_sentences(spark: SparkSession, count: int = 8000) -> DataFrame:
    """Generate (doc_id, text, spans) rows, each a sentence containing one PII value or hard negative."""
    formats = [
        struct(
            lit(kind).alias("kind"),
            lit(evidence).alias("evidence"),
            lit(template).alias("template"),
        )
        for (kind, evidence), templates in _FORMATS.items()
        for template in templates
    ]
    df = spark.range(count).toDF("doc_id")
    df = df.select(
        "doc_id",
        inline(F.slice(array(*formats), _random_index("format", len(formats)) + 1, 1)),
    )
    df = df.withColumns(
        {"value": _fill_template(col("template")), "cue": _random_index("cue", 3) - 1}
    )
    check_digit = (10 - luhn_sum(translate("value", "LX", "00"))) % 10
    for placeholder, digit in (
        ("L", check_digit),
        ("X", (check_digit + 1 + _random_index("error", 9)) % 10),
    ):
        df = df.withColumn(
            "value", replace("value", lit(placeholder), digit.cast("string"))
        )

    context_keyword = coalesce(
        *(
            when(col("kind") == kind, _random_choice("word", words))
            for kind, words in CONTEXT_KEYWORDS.items()
        )
    )
    keyword = (
        when(col("cue") > 0, context_keyword)
        .when(col("cue") < 0, _random_choice("word", NEGATIVE_KEYWORDS))
        .otherwise("here")
    )
    prefix = concat(lit("See the "), keyword, _random_choice("connector", _CONNECTORS))
    start = length(prefix).cast("long")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return df.select(
        "doc_id",
        concat(prefix, "value", _random_choice("ending", _ENDINGS)).alias("text"),
        when(col("evidence") + col("cue") > 0, array(span))
        .otherwise(array())
        .alias("spans"),
    )
