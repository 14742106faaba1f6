"""A conditional random field over a graph of tokens: neighbours in a chain, and distant ones that look alike.

Each node has a few features with a weight per label. Two kinds of edges join nodes: a chain edge weighs every
pair of labels of adjacent tokens, and a skip edge rewards tokens that repeat each other for being of one kind.
Labels are found by loopy message passing, for many documents at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Stands for the logarithm of zero, where two labels can't follow each other.
NEVER = -30.0
#: Edges whose messages are computed at once.
BLOCK_EDGES = 1 << 15


@dataclass
class Graph:
    """Tokens of one or more documents: feature ids, one row each, and both kinds of edges as pairs of rows."""

    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def joined(cls, graphs: list[Graph]) -> Graph:
        first = np.cumsum([0] + [len(g.features) for g in graphs])
        return cls(
            np.concatenate([g.features for g in graphs]),
            np.concatenate([g.chain + f for g, f in zip(graphs, first)]),
            np.concatenate([g.skip + f for g, f in zip(graphs, first)]),
        )


    def spliced(self, seed: int = 0) -> Graph:
        """The same tokens with each chain continued by another one, chosen at random."""
        heads = np.setdiff1d(np.arange(len(self.features)), self.chain[:, 1])
        tails = np.setdiff1d(np.arange(len(self.features)), self.chain[:, 0])
        joints = np.stack([tails, np.random.default_rng(seed).permutation(heads)], axis=1)
        return Graph(self.features, np.concatenate([self.chain, joints]), self.skip)


@dataclass
class Labels:
    """Label 0 is none; each kind has one label for the token that begins it and one for those that continue it."""

    kinds: int

    @property
    def count(self) -> int:
        return 1 + 2 * self.kinds

    @property
    def kind(self) -> np.ndarray:
        """The kind of each label, -1 for none."""
        return np.append(-1, np.repeat(np.arange(self.kinds), 2))

    @property
    def continues(self) -> np.ndarray:
        return np.append(False, np.tile([False, True], self.kinds))

    @property
    def barred(self) -> np.ndarray:
        """``NEVER`` where the second label continues another kind than the first one\'s."""
        return np.where(self.continues[None, :] & (self.kind[:, None] != self.kind[None, :]), NEVER, 0.0)

    @property
    def alike(self) -> np.ndarray:
        return (self.kind[:, None] == self.kind[None, :]).astype(float)


@dataclass
class Field:
    """The weights of a trained field."""

    labels: Labels
    nodes: np.ndarray  # feature, label
    chain: np.ndarray  # label, label after it
    skip: float

    def scores(self, graph: Graph) -> np.ndarray:
        """What each node alone says for each label; a token without one before it can't continue anything."""
        found = self.nodes[graph.features].sum(axis=1)
        first = np.ones(len(found), bool)
        first[graph.chain[:, 1]] = False
        found[first] += self.labels.barred[0]
        return found

    def marginals(self, graph: Graph, rounds: int = 100, settled: float = 1e-4) -> np.ndarray:
        """Probability of each label of each node, by message passing until no message changes any more.

        Without circles in the graph the result is exact once it has settled. Half of each message is kept from
        the round before, which lets circles settle too; ``rounds`` ends those that never do.
        """
        scores = self.scores(graph)
        ends = np.concatenate([graph.chain, graph.skip])
        source, target = np.concatenate([ends[:, 0], ends[:, 1]]), np.concatenate([ends[:, 1], ends[:, 0]])
        back = np.roll(np.arange(2 * len(ends)), len(ends))
        weights = np.stack([self.chain + self.labels.barred, (self.chain + self.labels.barred).T, self.skip * self.labels.alike])
        n = len(graph.chain), len(graph.skip)
        which = np.repeat([0, 2, 1, 2], [*n, *n])
        messages = np.zeros((len(source), self.labels.count))
        beliefs = scores
        for _ in range(rounds if len(source) else 0):
            rest = beliefs[source] - messages[back]
            new = np.empty_like(messages)
            for k in range(0, len(source), BLOCK_EDGES):
                part = slice(k, k + BLOCK_EDGES)
                both = rest[part, :, None] + weights[which[part]]
                top = both.max(axis=1)
                new[part] = top + np.log(np.exp(both - top[:, None]).sum(axis=1))
            new -= new.max(axis=1, keepdims=True)
            change = np.abs(new - messages).max()
            messages = (messages + new) / 2
            beliefs = scores.copy()
            np.add.at(beliefs, target, messages)
            if change < settled:
                break
        p = np.exp(beliefs - beliefs.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)


def train(graph: Graph, truth: np.ndarray, labels: Labels, features: int, steps: int = 200, rate: float = 0.1, penalty: float = 1e-4, skip: float = 2.0) -> Field:
    """Fits the weights so that each node's label is likely given those of its neighbours (pseudo-likelihood).

    ``skip`` is the weight of a skip edge as far as the examples don't tell.
    """
    before, after = graph.chain.T
    here, there = np.concatenate([graph.skip, graph.skip[:, ::-1]]).T
    field = Field(labels, np.zeros((features, labels.count)), np.zeros((labels.count,) * 2), skip)
    barred, alike = labels.barred, labels.alike
    cut = features * labels.count
    usual = np.append(np.zeros(cut + labels.count**2), skip)
    weights, mean, square, n = usual.copy(), np.zeros(len(usual)), np.zeros(len(usual)), max(len(truth), 1)
    # Errors are summed per feature over sorted ids.
    order = np.argsort(graph.features, axis=None, kind="stable")
    ids, starts = np.unique(graph.features.ravel()[order], return_index=True)
    nodes_of = order // graph.features.shape[1]
    for step in range(1, steps + 1):
        logits = field.scores(graph)
        np.add.at(logits, after, (field.chain + barred)[truth[before]])
        np.add.at(logits, before, (field.chain + barred).T[truth[after]])
        np.add.at(logits, here, field.skip * alike[truth[there]])
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(truth)), truth] -= 1
        nodes, chain = np.zeros_like(field.nodes), np.zeros_like(field.chain)
        nodes[ids] = np.add.reduceat(error[nodes_of], starts)
        np.add.at(chain, truth[before], error[after])
        np.add.at(chain.T, truth[after], error[before])
        agree = (error[here] * alike[truth[there]]).sum()
        gradient = np.concatenate([nodes.ravel(), chain.ravel(), [agree]]) / n + penalty * (weights - usual)
        # Steps are scaled by the usual size of each weight's gradient (Adam).
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights[-1] = max(weights[-1], 0.0)
        field.nodes, field.chain = weights[:cut].reshape(features, -1), weights[cut:-1].reshape(labels.count, -1)
        field.skip = float(weights[-1])
    return field
