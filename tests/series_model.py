"""A plain-Python, run-by-run model of the reminder series, for checking the Spark jobs."""

from __future__ import annotations


from tests.conftest import duck_rows

LEADS = ((1, 1, 86400), (3, 172800, 259200))


def _verdicts(data_dir):
    rows = duck_rows(
        "SELECT lower(email), verdict, answered_at FROM address_checks WHERE verdict IS NOT NULL", data_dir
    )
    best = {}
    for key, verdict, at in rows:
        cur = best.get(key)
        if cur is None or at > cur[0]:
            best[key] = (at, verdict)
        elif at == cur[0]:
            best[key] = (at, cur[1] and verdict)
    return {k: v for k, (_, v) in best.items()}


def simulate(data_dir, joined=None, verifier=None):
    """Outcomes ``{(run_id, id): (lead, charged, verdict, outcome)}`` and the final table.

    ``joined`` maps the key of a later subscriber to its row and the time from which runs see it; ``verifier``
    answers for an address instead of the stored answers.
    """
    subs = {r[0]: list(r) for r in duck_rows("SELECT DISTINCT * FROM subscribers", data_dir)}
    since = {key: at for key, (_, at) in (joined or {}).items()}
    subs |= {key: list(row) for key, (row, _) in (joined or {}).items()}
    runs = duck_rows("SELECT run_id, as_of FROM campaign_runs ORDER BY as_of, run_id", data_dir)
    verifier = verifier or _verdicts(data_dir).get
    sent = set()
    out = {}
    for run_id, as_of in runs:
        for sid, row in subs.items():
            _, username, validts, confirmed, checked, valid, email = row
            if validts is None or since.get(sid, as_of) > as_of:
                continue
            left = validts - as_of
            lead = next((label for label, lo, hi in LEADS if lo <= left <= hi), None)
            if lead is None:
                continue
            key = (sid, validts, lead)
            if email is None:
                out[(run_id, sid)] = (lead, False, None, "suppressed")
            elif key in sent:
                out[(run_id, sid)] = (lead, False, None, "duplicate")
            elif checked:
                outcome = "sent" if valid else "suppressed"
                out[(run_id, sid)] = (lead, False, None, outcome)
            else:
                v = verifier(email.lower())
                if v is None:
                    out[(run_id, sid)] = (lead, False, None, "unverified")
                    continue
                row[4], row[5] = True, v
                outcome = "sent" if v else "suppressed"
                out[(run_id, sid)] = (lead, True, v, outcome)
            if out[(run_id, sid)][3] == "sent":
                sent.add(key)
    return out, subs
