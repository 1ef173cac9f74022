"""tidewater: event-stream and table analytics as Spark DataFrame jobs.

Every operator is a function from DataFrame to DataFrame that runs the same
way over a bounded table (batch) or, where Spark allows it, over a streaming
DataFrame.  Jobs that depend on arrival order take an explicit order column,
because Spark DataFrames carry no implicit order.
"""

from tidewater.session import build_session, ensure_session_defaults, checkpoint_root

__all__ = ["build_session", "ensure_session_defaults", "checkpoint_root"]
