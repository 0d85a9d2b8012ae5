"""Reference implementation of connected components using union-find."""


def find_connected_components(edges):
    """Map each node in ``edges`` to the smallest node in its component."""
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
