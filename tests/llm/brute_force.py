"""Brute-force reference implementations shared by the operator tests."""

from itertools import combinations

from xxhash import xxh64_intdigest


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if roots[src] != roots[dst]:
                roots[src] = roots[dst] = min(roots[src], roots[dst])
                changed = True
    return roots


def simhash(text, shingle_size=4):
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def group_by_hamming_distance(fingerprints, max_distance=4):
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)
