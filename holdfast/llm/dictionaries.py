"""Train zstandard dictionaries on sample sets of any size."""

import zstandard

_MATCHED_BYTES = 6


def train_dictionary(samples: list[bytes], max_bytes: int, segment_bytes: int) -> bytes:
    """Train a dictionary of at most `max_bytes` from the samples' highest-scoring segments.

    Training fails if there are too few samples. In that case, fall back to the concatenated samples
    as a raw-content dictionary.
    """
    try:
        dictionary = zstandard.train_dictionary(
            max_bytes, samples, k=segment_bytes, d=_MATCHED_BYTES, split_point=1.0
        )
    except zstandard.ZstdError:
        return b"".join(samples)[-max_bytes:]
    return dictionary.as_bytes()
