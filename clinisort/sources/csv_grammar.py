"""Regular expressions for the CSV dialect of deliveries and snapshots, compatible with both Java and Python.

The dialect is RFC 4180 with LF or CRLF line endings. Quotes inside an unquoted field, backslashes and bare
carriage returns are literal text, and empty lines are skipped. The outer quantifiers are possessive, so matching
never backtracks.
"""

from clinisort.functions.literals import quoted

_IN_QUOTES = r'(?:[^"]+|"")*+'
_CELL = rf'(?:"{_IN_QUOTES}"|(?!"))(?:[^,\r\n]+|\r(?!\n))*+'
_END = r"(?!.)"

# Group 1 captures a record. If a quote is never closed, the remaining input matches without that group.
RECORD_PATTERN = (
    rf"(?s)(?:\r?\n)*+(?=.)(?:({_CELL}(?:,{_CELL})*+)(?:(?:\r?\n)++|{_END})|.++)"
)
# Group 1 captures a raw field. The record must be prefixed with a comma.
CELL_PATTERN = rf",({_CELL})"
# Matches an opening, escaped (doubled) or closing quote in a quoted field. Groups 1 and 2 capture the text to keep.
QUOTE_PATTERN = r'(?s)"(?:(?<=^")|(")|(.*))'

# Spark SQL fragments: a record pattern anchored at the end of the previous match, and ``content`` without its BOM.
NEXT_RECORD_PATTERN = quoted(rf"\G{RECORD_PATTERN}")
BOM = "X'EFBBBF'"
WITHOUT_BOM = f"IF(substr(content, 1, 3) = {BOM}, substr(content, 4), content)"
