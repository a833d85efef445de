"""SQL query that produces the same result as `stream_embed`."""

from docvec.plans.common_sql import HEX_ID
from docvec.plans.embedding_sql import PROCESSED_ITEMS

VECTORS_OF_QUEUED_DOCUMENTS = f"""
WITH items AS (
    SELECT envelope['payload_ref'] AS payload_ref, message_id AS turn FROM queue_messages
    WHERE envelope['hook'] = 'raw_input_embedder'
),
{PROCESSED_ITEMS}
SELECT {HEX_ID} AS id, reply AS embedding FROM worked WHERE outcome = 'embedded'
"""
