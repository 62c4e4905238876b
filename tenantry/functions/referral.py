"""Marketing attribution from the free-text referral path recorded at signup."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import contains, lit, regexp_extract

from tenantry.functions.columns import Expr, as_column, first_match
from tenantry.functions.text import is_blank, null_if_empty, trim

# Maps referral path substrings to traffic sources. Specific substrings must precede general ones.
SOURCES = {
    "구글": "google",
    "네이버_블로그": "naverblog",
    "네이버웍스": "naverworks",
    "네이버": "naver",
    "카카오웰": "kakaowelcome",
    "카카오": "kakao",
    "다우오피스": "dowoffice",
    "kt비즈오피스": "ktbizoffice",
    "뉴스와이어": "newswire",
    "깃북": "gitbook",
    "나무위키": "namuwiki",
    "유튜브": "youtube",
    "페이스북": "facebook",
    "chatgpt": "chatgpt",
    "perplexity": "perplexity",
    "ppss": "ppss",
    "teams": "teams",
    "빙": "bing",
    "네이트": "nate",
    "스티비": "stibe",
    "티스토리": "tistory",
    "aos": "android",
    "ios": "ios",
}

# Maps referral path substrings to marketing channels, in order of precedence.
CHANNELS = {
    "자연검색": "organic",
    "cpc": "cpc",
    "aos": "referral",
    "ios": "referral",
    "웍스": "referral",
    "블로그": "referral",
    "페이스북": "social",
    "인스타": "social",
    "social": "social",
    "referral": "referral",
}

# The Korean word for "app", and the site_medium_(keyword) pattern for paths that include a search keyword.
APP_MARKER = "앱"
KEYWORD_PATTERN = r"\A[^_]+_[^_]+_[(]?([^)_]+)[)]?\z"


def classify_referral(
    lower_path: Expr, label_by_substring: Mapping[str, str]
) -> Column:
    """Label a lowercased path by the first matching substring in the mapping.

    Falls back to ``direct`` or ``not_set`` if nothing matches. Returns null for a blank path.
    """
    path = as_column(lower_path)
    rules = [
        (contains(path, lit(substring)), label)
        for substring, label in label_by_substring.items()
    ]
    return first_match(
        [(is_blank(path), None), *rules, (trim(path) == "direct", "direct")], "not_set"
    )


def extract_keyword(path: Expr) -> Column:
    """Extract the search keyword from the path, or return null if there is none."""
    return null_if_empty(regexp_extract(as_column(path), KEYWORD_PATTERN, 1))


def device_class(path: Expr) -> Column:
    """Classify the device as ``app`` or ``pc``, or as ``unknown`` if the path is blank."""
    return first_match(
        [(is_blank(path), "unknown"), (as_column(path).contains(APP_MARKER), "app")],
        "pc",
    )


def signup_route(path: Expr) -> Column:
    """Return ``app`` for mobile app signups and ``web`` otherwise."""
    return first_match([(as_column(path).rlike(r"\A(AOS|iOS)"), "app")], "web")
