"""Column expressions for tokenizing text into node names and words."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all

# A name is a run of any characters except Unicode whitespace and the separators U+001C to U+001F.
NAME_PATTERN = r"[^\p{IsWhite_Space}\x1c-\x1f]+"
WORD_PATTERN = r"\p{L}+"


def tokens(line: Column | str) -> Column:
    """Extract the node names from an edge-list line, verbatim."""
    return regexp_extract_all(line, lit(NAME_PATTERN), 0)


def words(text: Column | str) -> Column:
    """Lowercase the text and extract all maximal runs of letters."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)
