"""A plain-Python, batch-by-batch model of the bulk sign-up insert."""

from __future__ import annotations

from tests.conftest import duck_rows


def simulate(data_dir):
    """Accepted ``{(batch_id, line_no)}`` and rejections ``{batch_id: (rows, offending)}``."""
    taken_u, taken_e = set(), set()
    for u, e in duck_rows("SELECT username, email FROM subscribers", data_dir):
        if u is not None:
            taken_u.add(u.lower())
        if e is not None:
            taken_e.add(e.lower())
    rows = duck_rows("SELECT batch_id, line_no, username, email FROM signups ORDER BY batch_id, line_no", data_dir)
    batches = {}
    for b, n, u, e in rows:
        batches.setdefault(b, []).append((n, u, e))
    accepted, rejected = set(), {}
    for b in sorted(batches):
        lines = batches[b]
        us = [u.lower() for _, u, _ in lines if u is not None]
        es = [e.lower() for _, _, e in lines if e is not None]
        offending = 0
        for _, u, e in lines:
            bad = u is None or e is None or len(u) > 32 or len(e) > 320
            if u is not None and (u.lower() in taken_u or us.count(u.lower()) > 1):
                bad = True
            if e is not None and (e.lower() in taken_e or es.count(e.lower()) > 1):
                bad = True
            offending += bad
        if offending:
            rejected[b] = (len(lines), offending)
        else:
            accepted.update((b, n) for n, _, _ in lines)
            taken_u.update(us)
            taken_e.update(es)
    return accepted, rejected
