"""Byte-pair merges, and which tokens can stand next to each other in their result."""

from __future__ import annotations

from collections.abc import Callable, Sequence

MOST_KEPT = 1 << 20


class Bounded(dict):
    """Results of ``make`` by argument; emptied when it holds ``most``, so memory stays bounded."""

    def __init__(self, make: Callable, most: int = MOST_KEPT):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        self[key] = value = self.make(key)
        return value


class Merges:
    """Merge rules: ``rank`` gives the priority of joining two neighbours, lowest first, or None.

    ``symbols`` cuts a token into the symbols that merging starts from.

    A sequence of tokens is the result of merging its text exactly if every
    two neighbours are the result of merging theirs. ``fit`` holds that for
    pairs; a left neighbour of None stands for the start of the text.
    """

    def __init__(self, rank: Callable[[str, str], int | None], symbols: Callable[[str], Sequence[str]]):
        self.rank, self.symbols = rank, symbols
        self.made = Bounded(self._made)
        self.fit = Bounded(self._fit)

    def merge(self, tokens: Sequence[str], least: int = 1) -> list[str]:
        """Join the neighbours of lowest rank, leftmost first, until none can be joined or ``least`` are left."""
        tokens, rank = list(tokens), self.rank
        ranks = [rank(a, b) for a, b in zip(tokens, tokens[1:], strict=False)]
        while len(tokens) > least and (low := min((r for r in ranks if r is not None), default=None)) is not None:
            i = ranks.index(low)
            tokens[i:i + 2] = [tokens[i] + tokens[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(tokens[i - 1], tokens[i])
            if i < len(ranks):
                ranks[i] = rank(tokens[i], tokens[i + 1])
        return tokens

    def _made(self, token: str) -> tuple[float, str, str] | None:
        """The join that completes a token: its rank and parts. Rank -1 for a symbol, None if merging never gives it."""
        parts = self.merge(self.symbols(token), 2)
        if len(parts) == 1:
            return -1, token, token
        rank = self.rank(*parts) if len(parts) == 2 else None
        return None if rank is None else (rank, *parts)

    def _fit(self, pair: tuple[str | None, str]) -> bool:
        """Undo the joins of both tokens, latest first, and see whether their edges would have joined before that."""
        left, right = pair
        two = self.made[right]
        if left is None or two is None:
            return two is not None
        one = self.made[left]
        taken_left = taken_right = float("inf")  # rank of the join that takes the edge away from the other
        while True:
            across = self.rank(left, right)
            # Of equal ranks the leftmost goes first.
            if across is not None and across < taken_left and across <= taken_right:
                return False
            if one[0] > two[0]:
                taken_left, _, left = one
                one = self.made[left]
            elif two[0] >= 0:
                taken_right, right, _ = two
                two = self.made[right]
            else:
                return True
