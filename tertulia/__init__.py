"""tertulia: warehouse loads and analytics for a group-chat service, on Spark.

The package turns the raw records a chat service emits (users, chats,
memberships, messages, reactions, bookings and their events) into a star
schema through full, incremental and backfill loads, and answers activity,
engagement, booking and data-quality questions over it.  It also analyses the
service's metric samples and container logs and processes live message and
connection streams with Structured Streaming.

Every operator is a function from DataFrames to a DataFrame; I/O lives in
``tertulia.sources`` (reads and writes) and ``tertulia.streaming``.
"""

from datetime import datetime, timezone

#: Default processing time used by loads and reports: every "now" of the
#: service is replaced by this explicit instant.
DEFAULT_AS_OF = datetime(2024, 2, 3, 12, 0, 0, tzinfo=timezone.utc)

__all__ = ["DEFAULT_AS_OF"]
