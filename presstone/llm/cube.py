"""The cube method of balanced sampling (Deville and Tillé, 2004), for two balancing totals."""

import numpy as np

# The last _FLIGHT_UNITS are resolved one step at a time, and the landing phase tries every rounding
# of the last _LANDING_UNITS.
_FLIGHT_UNITS = 256
_LANDING_UNITS = 8

_ROUNDING_TOLERANCE = 1e-9
# Weight of the first total's error relative to the second's in the landing phase.
_FIRST_TOTAL_WEIGHT = 10


def fly(
    chances: np.ndarray,
    amounts: np.ndarray,
    random: np.random.Generator,
    leaving: int = 2,
) -> np.ndarray:
    """Run the flight phase until at most ``leaving`` (>= 2) inclusion probabilities are fractional.

    ``amounts`` has two columns, and both totals ``chances @ amounts`` are preserved. Any three
    units have a direction in the null space of these two constraints. Each step follows it until
    one probability reaches 0 or 1, choosing the sign at random so that every unit's expectation is
    preserved. All disjoint triples are updated at once.
    """
    chances = _snap_probabilities(chances)
    while len(fractional := _find_fractional_indices(chances)) > leaving:
        triples = fractional[: len(fractional) // 3 * 3].reshape(-1, 3)[
            : len(fractional) - leaving
        ]
        directions = _find_null_space_directions(amounts[triples].astype(float))
        chances[triples] = _run_flight_step(chances[triples], directions, random)
    return chances


def draw(
    chances: np.ndarray, amounts: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Draw a sample with the flight and landing phases, preserving both totals up to rounding.

    Two small units can barely offset a large one, so the final flight steps pivot on the largest
    unit and compensate with all the others. This leaves only small units for the landing phase.
    """
    chances = fly(chances, amounts, random, _FLIGHT_UNITS)
    while len(fractional := _find_fractional_indices(chances)) > _LANDING_UNITS:
        constraints = np.linalg.qr(amounts[fractional])[0]
        projections = np.eye(len(fractional)) - constraints @ constraints.T
        can_move = projections.diagonal() > _ROUNDING_TOLERANCE
        pivot = np.argmax(np.where(can_move, amounts[fractional, 0], -1))
        chances[fractional] = _run_flight_step(
            chances[None, fractional], projections[None, pivot], random
        )[0]
    return _run_landing_phase(chances, amounts)


def _run_flight_step(
    chances: np.ndarray, directions: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    forward = _compute_max_step(chances, directions)
    backward = _compute_max_step(chances, -directions)
    is_forward = random.random(len(chances)) * (forward + backward) < backward
    return _snap_probabilities(
        chances + np.where(is_forward, forward, -backward)[:, None] * directions
    )


def _run_landing_phase(chances: np.ndarray, amounts: np.ndarray) -> np.ndarray:
    """Round the remaining fractional probabilities, minimizing the error in both totals.

    The error in the first total is at most half the amount of the largest remaining unit.
    """
    fractional = _find_fractional_indices(chances)
    rounded = chances.copy()
    if len(fractional):
        roundings = (
            np.arange(1 << len(fractional))[:, None] >> np.arange(len(fractional))
        ) & 1
        errors = np.abs((roundings - chances[fractional]) @ amounts[fractional])
        scaled_errors = errors / np.maximum(np.median(amounts[fractional], axis=0), 1)
        costs = np.hypot(_FIRST_TOTAL_WEIGHT * scaled_errors[:, 0], scaled_errors[:, 1])
        exceeds_bound = errors[:, 0] > amounts[fractional, 0].max() / 2
        rounded[fractional] = roundings[np.lexsort((costs, exceeds_bound))[0]]
    return rounded


def _find_null_space_directions(amounts: np.ndarray) -> np.ndarray:
    """Return a direction per triple that preserves both totals. Second amounts must be positive."""
    first, second = amounts[:, :, 0], amounts[:, :, 1]
    directions = np.cross(first, second)
    # If the constraints are parallel, a two-unit exchange that preserves one total preserves both.
    is_parallel = ~directions.any(axis=1)
    directions[is_parallel] = np.cross(second[is_parallel], [0.0, 0.0, 1.0])
    return directions


def _compute_max_step(chances: np.ndarray, directions: np.ndarray) -> np.ndarray:
    slack = np.where(directions > 0, 1 - chances, chances)
    with np.errstate(divide="ignore"):
        return (slack / np.abs(directions)).min(axis=1)


def _find_fractional_indices(chances: np.ndarray) -> np.ndarray:
    return np.flatnonzero((chances > 0) & (chances < 1))


def _snap_probabilities(chances: np.ndarray) -> np.ndarray:
    return np.where(
        chances < _ROUNDING_TOLERANCE,
        0.0,
        np.where(chances > 1 - _ROUNDING_TOLERANCE, 1.0, chances),
    )
