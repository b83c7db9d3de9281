"""Detect license texts, notices and mentions in documents."""

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

from siloscope.llm.corpus import with_text_metrics
from siloscope.llm.license_markup import TemplateAutomaton, extract_words
from siloscope.llm.license_templates import MENTIONS, TEMPLATES

_SPANS_SCHEMA = "array<struct<label: string, first_word: bigint, last_word: bigint>>"
_SPAN_FIELDS = [("label", "string"), ("first_word", "int64"), ("last_word", "int64")]


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    mentions: Mapping[str, str] = MENTIONS,
) -> DataFrame:
    """Add ``n_words`` and two arrays of 0-based (``label``, ``first_word``, ``last_word``) spans.

    ``licenses`` holds the spans that match one of the labelled ``templates``, whose mandatory text
    must appear word for word. ``mentions`` holds every occurrence of the given phrases. An
    automaton only runs on texts that contain all its mandatory words. No shuffle is required.

    Null or empty text yields zero words and empty arrays. Long texts are not truncated. If several
    templates match the same span, each is reported. Duplicate rows are scanned independently, and
    empty input yields empty output. Other columns are preserved unless they share a name with one
    of the three output columns.
    """
    automata = [(label, TemplateAutomaton(template)) for label, template in templates]
    phrases = [(label, extract_words(phrase)) for phrase, label in mentions.items()]
    keywords = set().union(
        *(automaton.mandatory for _, automaton in automata),
        *(words for _, words in phrases),
    )

    def scan_text(text: str) -> tuple[int, list, list]:
        words = extract_words(text)
        found_keywords = keywords.intersection(words)
        license_spans = [
            (label, *span)
            for label, automaton in automata
            if automaton.mandatory <= found_keywords
            for span in automaton.spans(words)
        ]
        mention_spans = [
            (label, first, first + len(phrase) - 1)
            for label, phrase in phrases
            if found_keywords.issuperset(phrase)
            for first, word in enumerate(words)
            if word == phrase[0] and words[first : first + len(phrase)] == phrase
        ]
        return len(words), license_spans, mention_spans

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[dict]:
        spans_type = pa.list_(pa.struct(_SPAN_FIELDS))
        for texts in filter(len, batches):
            n_words, license_spans, mention_spans = zip(
                *(scan_text(text.as_py()) for text in texts)
            )
            yield {
                "n_words": pa.array(n_words, pa.int64()),
                "licenses": pa.array(license_spans, spans_type),
                "mentions": pa.array(mention_spans, spans_type),
            }

    return with_text_metrics(
        docs,
        scan_batches,
        f"n_words bigint, licenses {_SPANS_SCHEMA}, mentions {_SPANS_SCHEMA}",
    )
