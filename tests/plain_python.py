"""Row-by-row reference implementations of the text transformations, used to verify Spark output."""

import regex

from tests.helpers import read_stored_rows

THEME_PLACEHOLDERS = {"", "nan", "General/Other", "NLP_FAILED"}


def strip(text: str) -> str:
    return regex.sub(r"^\p{White_Space}+|\p{White_Space}+\Z", "", text)


def is_blank(text: str | None) -> bool:
    return not strip(text or "")


def theme_set(themes: str | None, ignore: set[str] = THEME_PLACEHOLDERS) -> set[str]:
    return {strip(theme) for theme in (themes or "").split(",")} - ignore


def terms(words: list[str]) -> list[str]:
    tokens = [word for word in words if len(word) > 1]
    return [
        " ".join(tokens[i : i + n])
        for n in (1, 2, 3)
        for i in range(len(tokens) - n + 1)
    ]


def load_cleaned_reviews(data_dir: str) -> list[dict]:
    """Load the stored reviews and add ``words``: lemmatized tokens with stop words removed."""
    lexicon = {entry["word"]: entry for entry in read_stored_rows(data_dir, "lexicon")}
    reviews = read_stored_rows(data_dir, "reviews")
    for review in reviews:
        tokens = regex.findall(r"[\p{L}\p{N}]+", (review["review_text"] or "").lower())
        entries = [
            (token, lexicon.get(token, {})) for token in tokens if token.isalpha()
        ]
        review["words"] = [
            e.get("lemma") or word for word, e in entries if not e.get("is_stop")
        ]
    return reviews


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for left_char in left:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[i + 1] + 1,
                    costs[i] + 1,
                    prev_costs[i] + (left_char != right_char),
                )
            )
    return costs[-1]
