"""Word lists used to configure the jobs."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from clinisort.sources.files import exists, read_small_table
from clinisort.sources.phrases import CLASS_PHRASES, SHARED_PHRASES
from clinisort.sources.tables import export_path

MAX_ENTRIES = 100_000

# Standard English stop words. Contractions are omitted because tokens never contain an apostrophe.
ENGLISH_STOP_WORDS = tuple("""
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers
    herself it its itself they them their theirs themselves what which who whom this that these those am is
    are was were be been being have has had having do does did doing a an the and but if or because as until
    while of at by for with about against between into through during before after above below to from up
    down in out on off over under again further then once here there when where why how all any both each few
    more most other some such no nor not only own same so than too very s t can will just don should now d ll
    m o re ve y ain aren couldn didn doesn hadn hasn haven isn ma mightn mustn needn shan shouldn wasn weren
    won wouldn
    """.split())

# Strings that spreadsheet and DataFrame tools write for missing values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


class Phrase(NamedTuple):
    """A sentence template or placeholder value. A phrase with no label applies to every class."""

    list_name: str
    class_label: int | None
    text: str


BUILT_IN_PHRASES = tuple(
    Phrase(list_name, label, text)
    for label, phrase_lists in [(None, SHARED_PHRASES), *enumerate(CLASS_PHRASES)]
    for list_name, texts in phrase_lists.items()
    for text in texts
)


@dataclass(frozen=True)
class Lexicon:
    """Stop words for cleaning, missing-value markers for loading, and phrases for synthetic abstracts."""

    stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS
    null_markers: tuple[str, ...] = NULL_MARKERS
    phrases: tuple[Phrase, ...] = BUILT_IN_PHRASES

    def lists_for(self, label: int) -> dict[str, list[str]]:
        """Return the shared and class-specific phrases for ``label``, grouped by list name."""
        phrase_lists: dict[str, list[str]] = {}
        for phrase in self.phrases:
            if phrase.class_label in (None, label):
                phrase_lists.setdefault(phrase.list_name, []).append(phrase.text)
        return phrase_lists


DEFAULT_LEXICON = Lexicon()


def read_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """Read the data folder's ``lexicon`` table, falling back to the default lexicon if it does not exist."""
    path = export_path(spark, folder, "lexicon")
    if not exists(path):
        return DEFAULT_LEXICON
    rows = read_small_table(path, MAX_ENTRIES).sort_by("entry_id").to_pylist()
    phrases = tuple(
        Phrase(row["list_name"], row["class_label"], row["phrase"]) for row in rows
    )
    return Lexicon(
        stop_words=tuple(
            phrase.text for phrase in phrases if phrase.list_name == "stop_word"
        ),
        null_markers=tuple(
            phrase.text for phrase in phrases if phrase.list_name == "null_marker"
        ),
        phrases=phrases,
    )
