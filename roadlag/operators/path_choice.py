"""Sequential step of map matching: select the best path for a chunk of a GPS trace.

Implements the Viterbi algorithm for a hidden Markov model (Newson and Krumm, 2009) with costs in
metres: the distance driven, plus each point's squared offset divided by the noise. Because the cost
is linear in distance, one multi-source search from all previous candidates finds every best
predecessor (Eisner et al., 2011). Unmatched points and path breaks are allowed, each with a penalty.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from roadlag.operators.routing import AdjacencyList, find_shortest_paths

# Skipping a point costs its distance from the previous point plus a fixed penalty.
# A path break weights that distance more heavily and has a larger fixed penalty.
_SKIP_PENALTY_METRES = 200.0
_BREAK_FACTOR = 2.0
_BREAK_METRES = 250.0

# A path that extends less than this into a segment counts as touching the junction, not as a traversal.
_TOUCH_METRES = 20.0


class Link(NamedTuple):
    from_node: int
    to_node: int
    metres: float


class Candidate(NamedTuple):
    """A candidate match for point `seq`, `along` metres into a segment.

    `gap` is the distance in metres from the previous point.
    """

    seq: int
    gap: float
    segment: int
    along: float
    penalty: float


class Move(NamedTuple):
    """A full segment traversal (`along` is None), or a match of point `seq` to the last traversed segment."""

    segment: int
    is_forward: bool
    seq: int
    along: float | None


class _State(NamedTuple):
    cost: float
    candidate: Candidate
    previous: "_State | None"
    stays: bool = False
    entry: int | None = None
    trail: tuple | None = None


@dataclass
class _SegmentVisit:
    """A visit to one segment. The entry or exit node is None where the path starts or ends."""

    segment: int
    seq: int
    entry: int | None
    exit: int | None = None
    points: list[Candidate] = field(default_factory=list)


def choose_path(
    candidates: list[Candidate], links: list[Link], adjacency: AdjacencyList
) -> Iterator[Move]:
    """Return the lowest-cost path through the candidates, which must be sorted by `seq`."""
    states: list[_State] = []
    for _, layer in itertools.groupby(candidates, key=lambda candidate: candidate.seq):
        states = _advance_states(states, list(layer), links, adjacency)
    best_path = []
    state = min(states, key=_get_cost, default=None)
    while state:
        best_path.append(state)
        state = state.previous
    return _visits_to_moves(_build_visits(best_path[::-1]), links)


def _get_cost(state: _State) -> float:
    return state.cost


def _advance_states(
    states: list[_State],
    layer: list[Candidate],
    links: list[Link],
    adjacency: AdjacencyList,
) -> list[_State]:
    if not states:
        return [_State(candidate.penalty, candidate, None) for candidate in layer]

    def get_endpoints(candidate: Candidate) -> tuple[tuple[int, float], ...]:
        link = links[candidate.segment]
        return (link.from_node, candidate.along), (
            link.to_node,
            link.metres - candidate.along,
        )

    gap = layer[0].gap
    best_state = min(states, key=_get_cost)
    break_cost = best_state.cost + _BREAK_FACTOR * gap + _BREAK_METRES
    starts = [
        (state.cost + metres, node, state)
        for state in states
        for node, metres in get_endpoints(state.candidate)
    ]
    paths = find_shortest_paths(
        adjacency,
        starts,
        {node for candidate in layer for node, _ in get_endpoints(candidate)},
        break_cost,
    )

    next_states = []
    for candidate in layer:
        cost, transition = break_cost, (best_state,)
        for state in states:
            if state.candidate.segment == candidate.segment:
                same_segment_cost = state.cost + abs(
                    candidate.along - state.candidate.along
                )
                if same_segment_cost < cost:
                    cost = same_segment_cost
                    transition = (state, True)
        for node, metres in get_endpoints(candidate):
            if node in paths and paths[node][0] + metres < cost:
                node_cost, origin, trail = paths[node]
                cost = node_cost + metres
                transition = (origin, False, node, trail)
        next_states.append(_State(cost + candidate.penalty, candidate, *transition))

    # Prune states that cost more than a break from the best state, as they can never become optimal.
    prune_threshold = min(map(_get_cost, next_states)) + _BREAK_METRES
    skip_cost = gap + _SKIP_PENALTY_METRES
    return next_states + [
        state._replace(cost=state.cost + skip_cost)
        for state in states
        if state.cost + skip_cost < prune_threshold
    ]


def _build_visits(path: list[_State]) -> list[_SegmentVisit]:
    visits: list[_SegmentVisit] = []
    for state in path:
        if not state.stays:
            segment_entries = [(state.candidate.segment, state.entry)]
            trail = state.trail
            while trail:
                trail, node, segment = trail
                segment_entries.append((segment, node))
            for segment, node in reversed(segment_entries):
                if visits:
                    visits[-1].exit = node
                visits.append(_SegmentVisit(segment, state.candidate.seq, node))
        visits[-1].points.append(state.candidate)
    return visits


def _visits_to_moves(visits: list[_SegmentVisit], links: list[Link]) -> Iterator[Move]:
    """Convert visits to full segment traversals. If a visit only touches a junction, snap its points to it."""
    last_move: Move | None = None
    pending_seqs: list[int] = []
    for visit in visits:
        link = links[visit.segment]
        if visit.entry is None:
            last_move, pending_seqs = None, []
        directions = _get_travel_directions(visit, link)
        if not directions and last_move:
            yield from (
                last_move._replace(seq=point.seq, along=links[last_move.segment].metres)
                for point in visit.points
            )
        elif not directions:
            pending_seqs += [point.seq for point in visit.points]
        for is_forward, points in zip(directions, (visit.points, ())):
            last_move = Move(visit.segment, is_forward, visit.seq, None)
            yield last_move
            yield from (last_move._replace(seq=seq, along=0.0) for seq in pending_seqs)
            pending_seqs = []
            for point in points:
                yield last_move._replace(
                    seq=point.seq,
                    along=point.along if is_forward else link.metres - point.along,
                )


def _get_travel_directions(visit: _SegmentVisit, link: Link) -> tuple[bool, ...]:
    """Return an is_forward flag for each traversal of the segment: none, one, or two for a U-turn."""
    if visit.entry is None and visit.exit is None:
        return (visit.points[0].along <= visit.points[-1].along,)
    if None not in (visit.entry, visit.exit) and visit.entry != visit.exit:
        return (visit.entry == link.from_node,)
    at_start = link.from_node in (visit.entry, visit.exit)
    max_offset = max(
        point.along if at_start else link.metres - point.along for point in visit.points
    )
    if visit.entry == visit.exit:
        return (
            (at_start, not at_start)
            if max_offset > max(_TOUCH_METRES, link.metres / 2)
            else ()
        )
    return (
        (at_start == (visit.exit is None),)
        if max_offset > min(_TOUCH_METRES, link.metres / 2)
        else ()
    )
