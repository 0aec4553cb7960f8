"""A plain-Python statement of the scoring rules, used only to check the Spark plan."""

from __future__ import annotations

import math
import string
from decimal import ROUND_HALF_UP, Decimal


def _round(x: float, places: int) -> float:
    q = Decimal(1).scaleb(-places)
    return float(Decimal(repr(x)).quantize(q, rounding=ROUND_HALF_UP)) + 0.0


def _isupper(w: str) -> bool:
    return w == w.upper() and w != w.lower()


def score(text, lexicon: dict, roles: dict):
    if text is None:
        return (0.0, 0.0, 0.0, 0.0)
    words = []
    for t in text.split():
        s = t.strip(string.punctuation)
        words.append(t if len(s) <= 2 else s)
    if not words:
        return (0.0, 0.0, 0.0, 0.0)
    lw = [w.lower() for w in words]
    n_up = sum(1 for w in words if _isupper(w))
    cap_diff = 0 < n_up < len(words)
    vals = []
    for i, w in enumerate(words):
        if lw[i] not in lexicon:
            vals.append(0.0)
            continue
        v = lexicon[lw[i]]
        if cap_diff and _isupper(w):
            v += 0.733 if v > 0 else -0.733
        for d, k in ((1, 1.0), (2, 0.95), (3, 0.9)):
            j = i - d
            if j < 0 or lw[j] in lexicon:
                continue
            s = 0.0
            role = roles.get(lw[j])
            if role in ("booster", "dampener"):
                s = 0.293 if role == "booster" else -0.293
                if v < 0:
                    s = -s
                if _isupper(words[j]) and cap_diff:
                    s += 0.733 if v > 0 else -0.733
            v = v + s * k
            if role == "negator" or "n't" in lw[j]:
                v = v * -0.74
        vals.append(v)
    if "but" in lw:
        b = lw.index("but")
        vals = [v * 0.5 if i < b else v * 1.5 if i > b else v for i, v in enumerate(vals)]
    bangs = min(text.count("!"), 4) * 0.292
    q = text.count("?")
    qm = 0.96 if q > 3 else (q * 0.18 if q > 1 else 0.0)
    e = bangs + qm
    total = 0.0
    for v in vals:
        total += v
    s = total + e if total > 0 else (total - e if total < 0 else 0.0)
    compound = max(-1.0, min(1.0, s / math.sqrt(s * s + 15)))
    p = 0.0
    nn = 0.0
    z = 0
    for v in vals:
        if v > 0:
            p += v + 1
        if v < 0:
            nn += v - 1
        if v == 0:
            z += 1
    if p > abs(nn):
        p += e
    elif p < abs(nn):
        nn -= e
    denom = p + abs(nn) + z
    return (
        _round(abs(nn / denom), 3), _round(abs(z / denom), 3),
        _round(abs(p / denom), 3), _round(compound, 4),
    )
