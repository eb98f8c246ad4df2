"""Linear-time longest-match WordPiece tokenization (LinMaxMatch; Song et al., EMNLP 2021)."""

from collections import deque
from collections.abc import Iterable

# Root nodes of the two tries: word-initial pieces and continuation pieces.
_BEGIN, _CONTINUE = 0, 1


class PieceAutomaton:
    """Counts the pieces in a word's greedy longest-match tokenization.

    When the trie has no matching edge, a node's failure link points to the state reached after
    popping the longest matching pieces from the consumed input; ``_popped`` stores their count.
    This avoids both backtracking and materialising the pieces.
    """

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_BEGIN, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(_CONTINUE, piece) for piece in continuation_pieces
        }
        self._failure: list[int | None] = [None] * len(self._children)
        self._popped = [0] * len(self._children)

        queue = deque([_BEGIN, _CONTINUE])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                link = (
                    (_CONTINUE, 1)
                    if node in terminal_nodes
                    else self._link(parent, character)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _link(self, parent: int, character: str) -> tuple[int | None, int]:
        node = self._failure[parent]
        popped = self._popped[parent]
        while node is not None and character not in self._children[node]:
            node, popped = self._failure[node], popped + self._popped[node]
        return (None, 0) if node is None else (self._children[node][character], popped)

    def count(self, word: str) -> int:
        """Return the number of pieces, or 0 if greedy matching fails or the word is empty."""
        children = self._children
        failure = self._failure
        popped = self._popped
        node, num_pieces = _BEGIN, 0
        for character in word:
            while (child := children[node].get(character)) is None:
                node, num_pieces = failure[node], num_pieces + popped[node]
                if node is None:
                    return 0
            node = child
        while node != _CONTINUE:
            node, num_pieces = failure[node], num_pieces + popped[node]
            if node is None:
                return 0
        return num_pieces
