"""A small default English lexicon, so that enrichment works without custom word lists."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from starsift.schemas import LEXICON, constant_table

# Positive and negative sentiment words in app reviews. Inflected forms have the same polarity.
_POSITIVE = """
    amazing appreciate awesome beautiful best brilliant clear convenient easy efficient enjoy
    excellent fantastic fast friendly good great handy happy helpful impressive love nice perfect
    quick recommend reliable safe satisfied secure simple smooth stable superb thank useful
    wonderful
""".split()
_NEGATIVE = """
    annoying awful bad broken bug buggy complicated confusing crash delay difficult disappointed
    disappointing error expensive fail failure fraud freeze frustrating hate horrible impossible
    lag poor problem rude scam slow stuck terrible unable unreliable unstable useless waste worse
    worst wrong
""".split()

# Regularly inflected nouns and verbs found in banking reviews.
_REGULAR = """
    account agent alert allow app appreciate ask balance bank bill block branch bug button call
    card change charge check close code connect crash customer delay deposit design download enjoy
    error fail failure feature fee fingerprint fix hate help improve install interface issue lag
    limit load loan lock log login love menu message need network notification open option password
    payment problem receipt receive recommend refund register reply request require respond restart
    scam screen server service show speed start statement stop support thank time transaction
    transfer try update upgrade use user verify wait want waste work
""".split()
_DOUBLED_CONSONANT_WORDS = ("bug", "lag", "log", "scam", "stop", "transfer")

# Irregular forms and their lemmas.
_IRREGULAR = {
    "freezes": "freeze",
    "freezing": "freeze",
    "froze": "freeze",
    "lost": "lose",
    "paid": "pay",
    "sent": "send",
    "taken": "take",
    "takes": "take",
    "took": "take",
    "withdrawn": "withdraw",
    "withdrew": "withdraw",
}


def english_lexicon(spark: SparkSession) -> DataFrame:
    """Build a lexicon of Spark's English stop words, common banking lemmas and sentiment words."""
    lemmas = {
        form: word for word in _REGULAR for form in _regular_forms(word)
    } | _IRREGULAR
    polarities = dict.fromkeys(_POSITIVE, 1) | dict.fromkeys(_NEGATIVE, -1)
    # The tokenizer splits on apostrophes, so both parts of "doesn't" are stop words.
    default_stop_words = StopWordsRemover.loadDefaultStopWords("english")
    stop_words = {part for word in default_stop_words for part in word.split("'")}

    def to_row(word: str) -> tuple:
        polarity = polarities.get(word) or polarities.get(lemmas.get(word), 0)
        return word, lemmas.get(word), word in stop_words, polarity, polarity

    return constant_table(
        spark, LEXICON, map(to_row, sorted({*lemmas, *polarities, *stop_words}))
    )


def _regular_forms(word: str) -> tuple[str, str, str]:
    if word.endswith("y") and word[-2] not in "aeiou":
        return f"{word[:-1]}ies", f"{word[:-1]}ied", f"{word}ing"
    stem = (
        word + word[-1] if word in _DOUBLED_CONSONANT_WORDS else word.removesuffix("e")
    )
    plural = f"{word}es" if word.endswith(("s", "x", "ch", "sh")) else f"{word}s"
    return plural, f"{stem}ed", f"{stem}ing"
