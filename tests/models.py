"""Plain-Python statements of what operators compute, row by row."""


def periodic_count_model(rows: list[tuple], period_ms: int) -> list[tuple]:
    """A plain-Python statement of ``periodic_count`` for tests.

    ``rows`` are (key, order, time, watermark) in any order; returns
    (key, timer_ms, readings).
    """
    out = []
    by_key: dict = {}
    for r in sorted(rows, key=lambda r: r[1]):
        by_key.setdefault(r[0], []).append(r)
    for k, rs in by_key.items():
        count, deadline = 0, None
        for _, _, t, wm in rs:
            if deadline is not None and wm is not None and wm >= deadline:
                out.append((k, deadline, count))
                deadline = None
            count += 1
            if deadline is None:
                deadline = t + period_ms
        if deadline is not None:
            out.append((k, deadline, count))
    return out
