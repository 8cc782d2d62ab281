"""The view-message codec as column expressions.

A view message is ``<document>;<reader>``. Decoding accepts an optional sign
and ASCII digits that fit a signed 64-bit integer, the separator, then a
non-empty reader field that runs to the next separator or the end of the
value. Later fields are ignored and nothing is trimmed, so a reader keeps
its padding, case, Unicode form and even a trailing newline.

Everything here is a built-in Spark expression: decoding stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from covisit.settings import SEPARATOR

# The document field: optional sign, then ASCII digits only. `\z` anchors at
# the very end so a trailing newline does not pass as digits.
_DOCUMENT_FIELD = r"^[+-]?[0-9]+\z"

# Reasons a message is refused, in the order they are tested.
NULL_VALUE = "null_value"
BAD_DOCUMENT = "bad_document"
NO_READER = "no_reader"

# Reasons a view cannot be published as a message.
EMPTY_USER = "empty_user"
SEPARATOR_IN_USER = "separator_in_user"
NULL_USER = "null_user"
NULL_DOCUMENT = "null_document"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fields(value: Column) -> Column:
    # At most three parts: document, reader, and everything after them.
    return F.split(value, SEPARATOR, 3)


def decode_document(value: str | Column = "value") -> Column:
    """The document id of a message, or NULL when the field is not a 64-bit integer."""
    field = F.get(_fields(_col(value)), 0)
    return F.when(field.rlike(_DOCUMENT_FIELD), field.try_cast("long"))


def decode_reader(value: str | Column = "value") -> Column:
    """The reader field of a message exactly as written, NULL when there is no separator."""
    return F.get(_fields(_col(value)), 1)


def message_reject_reason(value: str | Column = "value") -> Column:
    """Why a message cannot be decoded, or NULL when it decodes."""
    value = _col(value)
    reader = decode_reader(value)
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(decode_document(value).isNull(), F.lit(BAD_DOCUMENT))
        .when(reader.isNull() | (reader == ""), F.lit(NO_READER))
    )


def encode_message(document_id: str | Column = "document_id",
                   user_id: str | Column = "user_id") -> Column:
    """``<document>;<reader>`` with the id in plain decimal and the name untouched."""
    return F.concat(_col(document_id).cast("string"), F.lit(SEPARATOR), _col(user_id))


def request_reject_reason(user: str | Column = "user_name",
                          document_id: str | Column | None = None) -> Column:
    """Why a view cannot travel as a message, or NULL when it can.

    A reader name must be non-empty and free of the separator, otherwise the
    message would not decode back to the same view. When ``document_id`` is
    given, NULL ids and names are refused too.
    """
    user = _col(user)
    reason = F.when(F.lit(False), F.lit(None).cast("string"))
    if document_id is not None:
        reason = reason.when(_col(document_id).isNull(), F.lit(NULL_DOCUMENT))
        reason = reason.when(user.isNull(), F.lit(NULL_USER))
    return (
        reason.when(user == "", F.lit(EMPTY_USER))
        .when(F.instr(user, SEPARATOR) > 0, F.lit(SEPARATOR_IN_USER))
    )
