"""Column functions that render HTML release notes and CSV lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docglean.functions import ColumnOrName, as_column
from docglean.functions.text import default_if_empty

# HTML report templates and the fallback note for releases without notes.
DOCUMENT_FORMAT = "<html><body><h1>%s - Release Notes</h1><ul>%s</ul></body></html>"
RELEASE_FORMAT = "<li><b>%s</b><ul>%s</ul></li>"
NOTE_FORMAT = "<li><p>%s</p></li>"
DEFAULT_NOTE = "Bug fixes"


def escape_html(text: ColumnOrName) -> Column:
    """Replace ``&``, ``<`` and ``>`` with their HTML entities."""
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def render_release(
    label: ColumnOrName, notes: ColumnOrName, escape: bool = True
) -> Column:
    """Render a release as a list item with a bold label and one paragraph per note."""
    format_text = escape_html if escape else as_column
    paragraphs = F.transform(
        default_if_empty(notes, F.lit(DEFAULT_NOTE)),
        lambda note: F.format_string(NOTE_FORMAT, format_text(note)),
    )
    return F.format_string(
        RELEASE_FORMAT, format_text(label), F.array_join(paragraphs, "")
    )


def render_digest(
    title: ColumnOrName, releases: ColumnOrName, escape: bool = True
) -> Column:
    """Wrap an array of rendered releases in an HTML document, treating a null array as empty."""
    format_text = escape_html if escape else as_column
    return F.format_string(
        DOCUMENT_FORMAT, format_text(title), F.concat_ws("", releases)
    )


def csv_line(values: ColumnOrName) -> Column:
    """Format a string array as a CSV line. Strings are quoted and nulls are not, to round-trip."""
    quote = F.lit('"')
    fields = F.transform(
        values,
        lambda value: F.concat(quote, F.replace(value, quote, F.lit('""')), quote),
    )
    return F.concat(F.array_join(fields, ",", null_replacement=""), F.lit("\n"))
