"""Structured Streaming jobs that update warehouse tables as input files arrive.

None uses a watermark, so late data is never dropped and deduplication state never expires. Files must arrive in
`arrival_id` order; within a micro-batch the order does not matter.
"""
