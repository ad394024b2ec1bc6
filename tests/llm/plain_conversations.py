"""A plain version of the conversation repair: all best edits by place and state, from the end."""

from functools import cache

NEXT = {0: ("user", 2), 1: ("user", 2), 2: ("assistant", 3), 3: ("user", 2)}  # start, after system, user, assistant


def faults(turns: list[tuple]) -> list[str | None]:
    out, seen = [], set()
    for _, role, text in turns:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def repair(turns: list[tuple]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, letters and the turns left; ``turns`` in order as (turn, role, text)."""
    marks = faults(turns)

    @cache
    def best(place: int, state: int, inserted: int = 0):
        role, then = NEXT[state]
        ways = [(0, "", ())] if place == len(turns) and state in (0, 3) else []

        def go(letter, cost, to, said=()):
            if to:
                ways.append((cost + to[0], letter + to[1], said + to[2]))

        if inserted < 2:
            go("I", 3, best(place, then, inserted + 1), ((role, ""),))
        if place < len(turns):
            _, own, text = turns[place]
            go("D", 4, best(place + 1, state))
            if marks[place] not in ("blank", "duplicate"):
                extra = 3 * (marks[place] == "truncated")
                if own[:1] == role[0]:
                    go("K", extra, best(place + 1, then), ((own, text),))
                elif state == 0 and own[:1] == "s":
                    go("K", extra, best(place + 1, 1), ((own, text),))
                go("R", 3 + extra, best(place + 1, then), ((role, text),))
        return min(ways, default=None)

    cost, audit, left = best(0, 0)
    return cost, audit, list(left)


def report(turns: list[tuple]) -> tuple:
    """gaps, blank, duplicate, truncated, illegal, cost, audit; and the turns left. ``turns`` in any order, null as None."""
    turns = sorted(((n, " " if r is None else r, " " if t is None else t) for n, r, t in turns), key=lambda x: (x[0] is not None, x[0] or 0, x[1].encode(), x[2].encode()))
    known = [n for n, *_ in turns if n is not None]
    marks = faults(turns)
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    cost, audit, left = repair(turns)
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    return (gaps, *(marks.count(m) for m in ("blank", "duplicate", "truncated")), illegal, cost, audit), left
