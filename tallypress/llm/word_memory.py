"""Cache per-word results across batches, since most words in a batch have appeared in an earlier one."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc

from tallypress.llm.batches import iter_chunks

# Once the cache reaches this size, it evicts everything except the words in the latest batch.
CACHE_BYTES = 96 << 20


class WordCache:
    """Memoises a vectorised function of words. Its input and output are binary arrays with one value per word."""

    def __init__(
        self, compute_fn: Callable[[pa.Array], pa.Array], capacity: int = CACHE_BYTES
    ) -> None:
        self._work_out = compute_fn
        self._capacity = capacity
        self._known = pa.schema(
            {"word": pa.large_binary(), "result": pa.large_binary()}
        ).empty_table()

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.cast(pa.large_binary()).dictionary_encode()
        unique_words = encoded.dictionary
        hits = self._known.filter(pc.is_in(self._known["word"], unique_words))
        misses = unique_words.filter(
            pc.invert(pc.is_in(unique_words, hits["word"].combine_chunks()))
        )
        new_entries = [
            pa.table({"word": chunk, "result": self._work_out(chunk)})
            for chunk in iter_chunks(misses)
        ]
        batch_entries = pa.concat_tables([hits, *new_entries])
        has_capacity = self._known.get_total_buffer_size() < self._capacity
        self._known = (
            pa.concat_tables([self._known, *new_entries])
            if has_capacity
            else batch_entries
        )
        indices = pc.index_in(
            unique_words, batch_entries["word"].combine_chunks()
        ).take(encoded.indices)
        return batch_entries["result"].combine_chunks().take(indices)
