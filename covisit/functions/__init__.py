"""Column expressions shared by batch and streaming jobs."""

from covisit.functions.messages import (
    decode_document,
    decode_reader,
    encode_message,
    message_reject_reason,
    request_reject_reason,
)
from covisit.functions.scoring import jaccard_ratio

__all__ = [
    "decode_document",
    "decode_reader",
    "encode_message",
    "message_reject_reason",
    "request_reject_reason",
    "jaccard_ratio",
]
