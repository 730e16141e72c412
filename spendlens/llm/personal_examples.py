"""Generate a small labelled dataset to bootstrap a PII tagger until real annotated data is available.

All data is synthetic. Templates are filled with random letters and digits and embedded in random filler
text, since the tagger relies on word shapes. Hard negatives are as frequent as positive examples, so the
tagger does not learn to flag every number or capitalised word as PII.
"""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

from pyspark.sql import DataFrame, SparkSession

from spendlens.llm.personal_patterns import Span

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Template syntax: {a|b} is a random choice, # a digit, ^ an uppercase letter, ~ a hex digit and $name a _FRAGMENT_TEMPLATES entry.
_FRAGMENT_TEMPLATES = {
    "name": "{$Word $Word|$Word $Word|$Word ^. $Word|$Word $Word-$Word|$Word $Word $Word}",
    "user": "{$word|$word.$word|$word##|$word.##|$word_$word|$Word.$Word|$word-$word}",
    "ending": "{com|org|net|de|fr|es|edu|io}",
    "month": "{January|February|March|April|May|June|July|August|September|October|November|December}",
    "date": "{##/##/####|#/##/####|##.##.####|####-##-##|{#|##} $month ####|$month {#|##}, ####}",
    "local": "{(###) ###-####|###-###-####|###.###.####|(###)###-####|#-###-###-####|## ## ## ## ##}",
    "group": "{~~~~|~~~~|~~~}",
    "hex": "~~~~~~~~~~~~~~~~~~~~",
}
# The PII span is delimited by « and ».
_PII_TEMPLATES = {
    "email": [
        "«$user@{$word|$word#.$word|$word-$word}.$ending»",
        "«$user{ [at] |[at]| (at) |(at)}$word{ [dot] |[dot]| (dot) |.}$ending»",
    ],
    "ip": [
        "«$group:$group:$group:$group:$group:$group:$group:$group»",
        "«$group:$group:$group::$group:$group»",
    ],
    "phone": [
        "«$local»",
        "«+{# (###) ###-####|## ## #### ####|## ### #######|#-###-###-####|## # ## ## ## ##}»",
        "{Tel.|Tel:|tel|Phone:|phone|Fax:|Mobile:|call|call me at|Telefon:} «{$local|### ####|###-####|#### ######}»",
    ],
    "name": [
        "{Mr.|Mrs.|Ms.|Dr.|Prof.|Mr|Mrs|Dr|Herr|Frau|Madame|Monsieur|Señor|Señora} «{$name|$Word}»",
        "{Name:|Patient:|Author:|my name is|My name is|signed by|Dear|Sincerely,|Regards,} «$name»",
    ],
    "address": [
        "«{#|##|###|####} {$Word|$Word $Word} {Street|Avenue|Road|Lane|Drive|Boulevard}»",
        "«{#|##|###} {rue|avenue|boulevard} {$Word|$Word $Word}»",
        "«{Calle|Avenida} $Word {#|##|###}»",
    ],
    "birthday": [
        "{born|born on|Born on|geboren am} «$date»",
        "{DOB|DOB:|date of birth:|Birthday:} «$date»",
    ],
    "account": [
        "«###-##-####»",
        "{SSN|SSN:} «{###-##-####|#########}»",
        "{|IBAN |IBAN: }«^^## {####|^^^^} #### #### ####{ ##| ####| #### ###}»",
        "{IBAN|IBAN:} «^^####################»",
        "{passport|Passport:|passport number|account number|Account number:} «{^########|#########|^^#######}»",
    ],
}
_HARD_NEGATIVE_TEMPLATES = [
    "{|on |Published |updated on |Date: |since }$date",
    "{version |Version |v|release |^^ ^^-^^ }{#.#|#.##.#|#.#.#.####}",
    "{###.###.###.###|##.###.#.###|###.##.###.##}",
    "{#|##|###|####|######|#########|#############|################|################}",
    "{#,###|#,###,###|##.##|#,###.##|##%|##:##|##:##:##|#### #### #### ####|### ### ###}",
    "{####-####|##-##|pp. ###-###|(####)|(###)|[##]|#-#|##(#):###-###}",
    "{ISBN ###-#-##-######-#|order ########|invoice ^^-######|^^^-####|room ###|page ##}",
    "{$hex|$hex$hex|~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~|^^^^^^#^^#^^^^##^^^^}",
    '{$word = "$hex$hex"|$word_$word=$word##|$word: $hex|$word($word)|$Word::$word}',
    "{https://|http://www.|www.|}$word.$ending{|/$word|/$word/####}",
    "{@$word|$word @ ##.##|at $word|dot $word|$word [$word] $word|$word ($word) $word}",
    "{$name|the $Word $Word|by the $Word|^^^ $Word $Word $Word}",
    "{$Word: $Word $Word|$Word $Word-$Word|$Word $Word, $Word #.#|## $Word $Word}",
    "{the name of|name|call|phone|born|number|the road|street|drive|signed|dear|account|patient|author|my|is $Word}",
    "{$word_at_$word|$word[$word][$word]|$word.$word|+---+--+|-----|$word + # - ##}",
    "{## ## ##|#### ####|# # # # #|### ## ####.#|#.# #.# #.#|$word\n#. $Word}",
]
_SEPARATORS = [
    *[" "] * 24,
    *[", ", ". "] * 3,
    ".\n",
    "\n",
    " | ",
    "!! ",
    ": ",
    " - ",
    "; ",
    "? ",
    " * ",
    " — ",
    "… ",
]
# Template words that are also common words in some language, so they do not indicate PII on their own.
_COMMON_WORDS = "at dot de es com net org io fr am on of by is my me name number call date dear road street".split()
_PLACEHOLDER_CHARSETS = {"#": digits, "^": ascii_uppercase, "~": digits + "abcdef"}


def generate_seed_examples(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` short texts with their ``spans``. The output is deterministic for a given ``seed``."""
    rng = Random(seed)
    return spark.createDataFrame(
        [generate_synthetic_example(rng) for _ in range(count)], LABELLED_SCHEMA
    )


def generate_synthetic_example(rng: Random) -> tuple[str, list[Span]]:
    """Generate a text with three inserted values, each either PII or a hard negative, and return it with its PII spans."""
    text = _generate_filler_text(rng, rng.randint(0, 5))
    spans = []
    for _ in range(3):
        if rng.random() < 0.5:
            text += _fill_template(rng, rng.choice(_HARD_NEGATIVE_TEMPLATES))
        else:
            (kind,) = rng.choices(
                list(_PII_TEMPLATES),
                [1 + len(templates) for templates in _PII_TEMPLATES.values()],
            )
            cue, value = (
                _fill_template(rng, rng.choice(_PII_TEMPLATES[kind]))
                .removesuffix("»")
                .split("«")
            )
            spans.append(Span(kind, len(text + cue), len(text + cue + value)))
            text += cue + value
        separator = rng.choice(_SEPARATORS)
        text += separator + _generate_filler_text(rng, rng.randint(1, 9), separator)
    return text[: spans[-1].end] if spans and rng.random() < 0.1 else text, spans


def _generate_filler_text(rng: Random, num_words: int, separator: str = "\n") -> str:
    """Generate random words to follow ``separator``, each with a trailing separator.

    Some outputs are uppercase, repeat words or contain extra punctuation.
    """
    (case_fn,) = rng.choices([str.lower, str.capitalize, str.upper], [20, 2, 1])
    text = ""
    word = ""
    repeat_words = rng.random() < 0.08
    add_punctuation = rng.random() < 0.06
    for _ in range(num_words * (1 + 2 * repeat_words)):
        if not (word and repeat_words and rng.random() < 0.9):
            word = (
                rng.choice(_COMMON_WORDS)
                if rng.random() < 0.25
                else _generate_word(rng)
            )
            if rng.random() < 0.06:
                word += rng.choice("--'/") + _generate_word(rng)
        text += (
            word.capitalize()
            if separator[0] in ".\n!?" and case_fn != str.upper
            else case_fn(word)
        )
        separator = rng.choice(_SEPARATORS)
        text += (
            separator[:-1]
            + add_punctuation * rng.randint(1, 3) * rng.choice(punctuation)
            + separator[-1]
        )
    return text


def _generate_word(rng: Random) -> str:
    return "".join(
        rng.choices(
            ascii_lowercase + "aeeio" * 2 + "éñü", k=1 + int(rng.gammavariate(2.5, 2))
        )
    )


def _fill_template(rng: Random, template: str) -> str:
    def expand_fragment(match: re.Match) -> str:
        return _FRAGMENT_TEMPLATES.get(match[1]) or (
            _generate_word(rng) if match[1] == "word" else f"^{_generate_word(rng)}"
        )

    while "{" in template or "$" in template:
        template = re.sub(
            r"\{([^{}]*)\}", lambda match: rng.choice(match[1].split("|")), template
        )
        template = re.sub(r"\$([A-Za-z]+)", expand_fragment, template)
    return re.sub(
        r"[#^~]", lambda match: rng.choice(_PLACEHOLDER_CHARSETS[match[0]]), template
    )
