"""Naive reference implementation of the prefix trie, built by enumerating every prefix as a tuple."""

import hashlib
from collections import defaultdict


def build_reference_trie(conversations):
    """Return the sorted trie node rows for a mapping of conversation IDs to lists of ``(role, text)`` turns."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))

    leaf_counts, bytes_saved, rows = {}, {}, []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, child_prefixes = ids_by_prefix[prefix], children[prefix]
        leaf_counts[prefix] = sum(leaf_counts[child] for child in child_prefixes) or 1
        bytes_saved[prefix] = sum(bytes_saved[child] for child in child_prefixes)
        bytes_saved[prefix] += (
            (len(conv_ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        )
        ended_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent_conv_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        digest = hashlib.sha256(ended_ids.encode()).hexdigest()
        rows.append(
            (
                conv_ids[0],
                len(prefix),
                parent_conv_id,
                len(conv_ids),
                len(child_prefixes),
                leaf_counts[prefix],
                bytes_saved[prefix],
                digest,
            )
        )
    return sorted(rows)
