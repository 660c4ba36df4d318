"""Per-model views of a shared batch, which mask its rows or remap its labels."""

from __future__ import annotations

from oddsmith.kernels.loss import Batch


def all_rows(batch: Batch) -> Batch:
    return batch


def rows_flagged(flag: str, batch: Batch) -> Batch:
    return {**batch, "copies": batch["copies"] * batch[flag]}


def rows_of_group(group: int, batch: Batch) -> Batch:
    return {**batch, "copies": batch["copies"] * (batch["group"] == group)}


def random_half(half: int, batch: Batch) -> Batch:
    """Select a random half of the rows. Each bit of the ``ticket`` hash defines a two-way split."""
    bit_idx, bit_value = divmod(half, 2)
    return {
        **batch,
        "copies": batch["copies"] * ((batch["ticket"] >> bit_idx) & 1 == bit_value),
    }


def against_rest(class_idx: int, batch: Batch) -> Batch:
    """Binarize the class indices in ``label`` one-vs-rest, with ``class_idx`` as the positive class."""
    return {**batch, "label": batch["label"] == class_idx}
