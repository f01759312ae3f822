"""Parser for logged LLM responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.functions.columns import fill_null
from sparkspread.sources.documents import NOT_JSON, with_document

_RESPONSE_FIELDS = """
    output struct<message struct<content array<struct<text string>>, stopReason string>>,
    usage struct<inputTokens bigint, outputTokens bigint>,
    stopReason string
"""


def decode_responses(responses: DataFrame) -> DataFrame:
    """Add each response's `content`, token counts, `stop_reason` and failure `reason`.

    The reason is 'call_failed' if the call logged an error, 'not_json' for a malformed body, and
    null for a valid response.
    """
    columns = {
        "reason": F.when(F.isnotnull("error"), "call_failed").when(
            F.isnull("document"), NOT_JSON
        ),
        "content": F.concat_ws("", "document.output.message.content.text"),
        "input_tokens": fill_null("document.usage.inputTokens", 0),
        "output_tokens": fill_null("document.usage.outputTokens", 0),
        "stop_reason": F.coalesce(
            "document.stopReason", "document.output.message.stopReason"
        ),
    }
    return (
        with_document(responses, _RESPONSE_FIELDS).withColumns(columns).drop("document")
    )
