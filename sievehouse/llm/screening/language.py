"""Language identification that combines text likelihoods with signals from the markup and URL.

    posterior ~ P(text | language) * P(declared tag | language) * P(language | host)

Each text contributes a soft vote based only on its likelihoods; grouped vote sums give the other two factors. A host's
language distribution is smoothed towards its domain's, the domain's towards its TLD's, and the TLD's towards the
corpus's. Tag and TLD reliability is thus learned from the corpus. Each text's vote is excluded from its own prior.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievehouse.llm.common.expressions import let
from sievehouse.llm.common.tables import deduplicate_by_id, store, text_or_empty
from sievehouse.llm.screening.language_model import UNDETERMINED, LanguageModel
from sievehouse.operators.joins import Lookup

MIN_CONFIDENCE = 0.8

# Pseudo-count for each level's prior, and the weight given to the language suggested by a tag or TLD.
_SMOOTHING = 5.0
_TRUST_IN_TAG, _TRUST_IN_SUFFIX = 0.9, 0.7

# Country-code TLDs with one predominant language.
_TLDS_BY_LANGUAGE = {
    "ar": "eg sa",
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr mc",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)"
_TLD_PATTERN = r"\.([a-z][a-z0-9-]*)$"
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][a-z0-9-]*))$"
)
_LANG_DECLARATION_PATTERNS = (
    r"(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*[\"']?([a-z]{2,3})(?![a-z])",
    r"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*[\"']?([a-z]{2,3})(?![a-z])",
)
_TAG_NAME_END = r"(?=[\s/>])"
_NOT_SELF_CLOSING = rf"{_TAG_NAME_END}(?![^<>]*/>)"
# As in a browser, an unclosed script or style element extends to the end of the page.
_SCRIPT_STYLE_PATTERN = (
    rf"<(script|style){_NOT_SELF_CLOSING}.*?(?:</\1{_TAG_NAME_END}[^<>]*>|\z)"
)
# Menu elements with the same tag can be nested. Matching stops at an unclosed one to keep the search linear.
_MENU_PART = rf"[^<]++|<(?!\2{_NOT_SELF_CLOSING}|/\2{_TAG_NAME_END})"
_MENU_END = rf"</\2{_TAG_NAME_END}[^<>]*>"
_BOILERPLATE_PATTERN = rf"<(nav|footer|aside){_NOT_SELF_CLOSING}(?:{_MENU_PART}|<\2{_NOT_SELF_CLOSING}(?:{_MENU_PART})*+{_MENU_END})*+{_MENU_END}"
_NON_CONTENT_PATTERN = rf"(?is)<!--.*?(?:-->|\z)|{_SCRIPT_STYLE_PATTERN}|{_BOILERPLATE_PATTERN}|<[^<>]*>|&#?\w+;"


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Extract visible ``text``, ``host`` and ``declared`` language per ``page_id`` from ``url`` and ``html``."""
    tags = (
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _LANG_DECLARATION_PATTERNS
    )
    return pages.select(
        "page_id",
        F.regexp_replace("html", _NON_CONTENT_PATTERN, " ").alias("text"),
        F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1).alias("host"),
        F.coalesce(*tags).alias("declared"),
    )


def extract_document_features(documents: DataFrame) -> DataFrame:
    """Extract features per ``doc_id``, using ``source`` as the host. The training label ``lang`` is ignored."""
    return documents.selectExpr(
        "doc_id", "string(text) AS text", "string(source) AS host", "'' AS declared"
    )


def identify_languages(
    features: DataFrame,
    model: LanguageModel,
    keys: Sequence[str],
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Predict each row's language from its ``text``, ``host`` and ``declared`` columns.

    Returns ``keys``, ``language``, ``confidence``, ``accepted`` and ``text_language`` (the text-only prediction).
    A text is accepted if a known language has a posterior of at least ``min_confidence``; ties are broken by language
    sort order. A text is ``UNDETERMINED`` if it is null, has no words, or fits no known language well enough for the
    model's strictness. Null hosts and tags are ignored. Every row, including duplicates, contributes a vote and is
    scored on its full text. Other columns are ignored, and empty input produces an empty result.
    """
    host = F.lower(F.coalesce("host", F.lit("")))
    scored = features.select(
        F.struct(*keys).alias("keys"),
        F.lower(F.coalesce("declared", F.lit(""))).alias("declared"),
        F.regexp_extract(host, _TLD_PATTERN, 1).alias("suffix"),
        F.regexp_extract(host, _DOMAIN_PATTERN, 1).alias("domain"),
        host.alias("host"),
        model.log_likelihoods(features.sparkSession, text_or_empty()).alias(
            "text_scores"
        ),
    )
    zero_vote = F.lit([0.0] * len(model.languages))
    votes = store(
        scored.withColumn("vote", F.coalesce(_softmax(F.col("text_scores")), zero_vote))
    )

    vote_sums = F.array(
        *(F.zeroifnull(F.sum(F.col("vote")[i])) for i in range(len(model.languages)))
    )
    totals = votes.select(vote_sums).first()[0]
    corpus_prior = {
        language: (total + 1) / (sum(totals) + len(totals))
        for language, total in zip(model.languages, totals)
    }
    enriched = votes
    for level in ("declared", "suffix", "domain", "host"):
        level_totals = votes.groupBy(level).agg(
            F.count("*").alias("n_rows"), vote_sums.alias(f"{level}_votes")
        )
        enriched = (
            Lookup(level_totals, [level], weight="n_rows")
            .join_to(enriched, ["keys"])
            .drop("n_rows")
        )

    posteriors = enriched.select(
        "keys", "text_scores", _compute_posterior(corpus_prior).alias("posterior")
    )
    language = _most_likely_language(F.col("posterior"), model.languages)
    confidence = F.coalesce(F.round(F.array_max("posterior"), 6), F.lit(0.0))
    return posteriors.select(
        "keys.*",
        language.alias("language"),
        confidence.alias("confidence"),
        ((language != UNDETERMINED) & (confidence >= min_confidence)).alias("accepted"),
        _most_likely_language(F.col("text_scores"), model.languages).alias(
            "text_language"
        ),
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return accepted documents with all their columns, optionally restricted to ``languages``.

    Rows with a null ``doc_id`` are dropped, and duplicate IDs are resolved by taking the maximum text.
    """
    deduplicated = deduplicate_by_id(documents)
    predictions = store(
        identify_languages(
            extract_document_features(deduplicated), model, ["doc_id"], min_confidence
        )
    )
    is_allowed = F.col("accepted") & F.col("language").isin(
        list(model.languages if languages is None else languages)
    )
    rejected_ids = store(predictions.filter(~is_allowed).select("doc_id"))
    return deduplicated.join(
        rejected_ids, deduplicated["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def _compute_posterior(corpus_prior: Mapping[str, float]) -> Column:
    language_by_tld = {
        tld: language
        for language, tlds in _TLDS_BY_LANGUAGE.items()
        for tld in tlds.split()
    }
    tld_language = F.try_element_at(
        F.map_from_arrays(
            F.lit(list(language_by_tld)), F.lit(list(language_by_tld.values()))
        ),
        "suffix",
    )
    prior = _compute_prior(corpus_prior, tld_language, _TRUST_IN_SUFFIX)
    # Exclude the child level's votes at each level to avoid double counting.
    for level, child_votes_col in (
        ("suffix", "domain_votes"),
        ("domain", "host_votes"),
        ("host", "vote"),
    ):
        prior = _smooth_prior(level, child_votes_col, prior)
    probs_given_tag = _smooth_prior(
        "declared",
        "vote",
        _compute_prior(corpus_prior, F.col("declared"), _TRUST_IN_TAG),
    )
    tag_likelihood = F.zip_with(
        probs_given_tag,
        F.lit(list(corpus_prior.values())),
        lambda prob, marginal: prob / marginal,
    )
    context_scores = F.zip_with(
        prior, tag_likelihood, lambda prob, likelihood: F.log(prob) + F.log(likelihood)
    )
    return _softmax(F.zip_with("text_scores", context_scores, lambda x, y: x + y))


def _compute_prior(
    corpus_prior: Mapping[str, float], hint: Column, weight: float
) -> Column:
    """Return the corpus prior, shifted towards the language in ``hint`` if that language is known."""
    languages = F.lit(list(corpus_prior))
    probs = F.lit(list(corpus_prior.values()))
    shifted = F.zip_with(
        languages,
        probs,
        lambda language, prob: (1 - weight) * prob
        + weight * (language == hint).cast("double"),
    )
    return F.when(F.array_contains(languages, hint), shifted).otherwise(probs)


def _smooth_prior(level: str, excluded_col: str, prior: Column) -> Column:
    is_known = (F.col(level) != "").cast("double")
    votes = F.zip_with(
        f"{level}_votes",
        excluded_col,
        lambda total, excluded: is_known * F.greatest(total - excluded, F.lit(0.0)),
    )
    return _normalize(
        F.zip_with(votes, prior, lambda count, prob: count + _SMOOTHING * prob)
    )


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            total, lambda divisor: F.transform(values, lambda value: value / divisor)
        )

    return let(weights, divide_by_sum)


def _softmax(scores: Column) -> Column:
    def shift_and_exponentiate(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda max_score: F.transform(
                values, lambda value: F.exp(value - max_score)
            ),
        )

    return _normalize(let(scores, shift_and_exponentiate))


def _most_likely_language(scores: Column, languages: list[str]) -> Column:
    position = F.array_position(scores, F.array_max(scores)).cast("int")
    return F.coalesce(F.get(F.lit(languages), position - 1), F.lit(UNDETERMINED))
