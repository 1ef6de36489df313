"""Plain-Python statements of the rules, used as models in tests."""

from __future__ import annotations

from collections import defaultdict


def anchors_of(times: list[int], gap: int) -> list[int]:
    """Anchors of one key: earliest time, then each time more than ``gap`` after the last anchor."""
    out: list[int] = []
    for t in sorted(set(times)):
        if not out or t - out[-1] > gap:
            out.append(t)
    return out


def label(events: list[tuple], gap: int) -> list[tuple]:
    """Every event row plus the latest anchor of its key at or before it (None for null time)."""
    by_key: dict[tuple, list[int]] = defaultdict(list)
    for ts, _eid, adv, user, typ in events:
        if ts is not None:
            by_key[(user, adv, typ)].append(ts)
    anchors = {k: anchors_of(v, gap) for k, v in by_key.items()}
    out = []
    for row in events:
        ts, _eid, adv, user, typ = row
        if ts is None:
            out.append((*row, None))
            continue
        a = max(x for x in anchors[(user, adv, typ)] if x <= ts)
        out.append((*row, a))
    return out


def kept(events: list[tuple], gap: int) -> list[tuple]:
    return [r[:5] for r in label(events, gap) if r[0] is not None and r[0] == r[5]]


def attributed(events: list[tuple], impressions: list[tuple], gap: int) -> list[tuple]:
    out = []
    for ts, eid, adv, user, typ in kept(events, gap):
        for its, iadv, _cr, iuser in impressions:
            if iadv == adv and iuser == user and (its is None or its <= ts):
                out.append((ts, eid, adv, user, typ))
                break
    return out


def report(events: list[tuple], impressions: list[tuple], gap: int) -> dict[tuple, tuple[int, int]]:
    counts: dict[tuple, int] = defaultdict(int)
    users: dict[tuple, set] = defaultdict(set)
    for ts, eid, adv, user, typ in attributed(events, impressions, gap):
        counts[(adv, typ)] += 1
        users[(adv, typ)].add(user)
    return {k: (counts[k], len(users[k])) for k in counts}
