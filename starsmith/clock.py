"""Default reference time for date rules in queries called without an ``as_of``.

No transformation reads the wall clock, so reruns are deterministic. Loads have no default: a
scheduler passes its own ``as_of``, and the CLI passes the current time.
"""

from datetime import datetime

AS_OF = datetime(2026, 6, 30, 12)
