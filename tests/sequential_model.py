"""A sequential, one-key-at-a-time model of the dwell job, used to check the Spark plans.

It replays batches in order and keeps last-seen state in a dict, the way a
single process applying the rule batch by batch would.
"""

from __future__ import annotations

from collections import defaultdict


def replay(rows, gap=1800, ttl=1800, seed=None):
    """rows: iterable of (key, batch_id, batch_time, timestamp).

    seed: {key: (last_ts, written_at_seconds)}. Returns {(key, batch_id): (min, max, prev, increment)}.
    """
    batches = defaultdict(list)
    times = {}
    for key, batch_id, batch_time, ts in rows:
        batches[(key, batch_id)].append(ts)
        times[batch_id] = batch_time
    state = dict(seed or {})
    out = {}
    for key, batch_id in sorted(batches, key=lambda kb: (kb[1], repr(kb[0]))):
        ts = batches[(key, batch_id)]
        lo, hi = min(ts), max(ts)
        bt = times[batch_id]
        prev = 0
        if key in state:
            last, written = state[key]
            if bt - written <= ttl:
                prev = last
        if prev >= lo:
            inc = hi - lo
        elif lo - prev > gap:
            inc = 0
        elif hi - prev <= gap:
            inc = hi - prev
        else:
            inc = lo - prev
        out[(key, batch_id)] = (lo, hi, prev, inc)
        state[key] = (hi, bt)
    return out, state
