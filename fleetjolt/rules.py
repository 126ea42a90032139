"""Time windows, thresholds and signal codes used in crash analysis."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Span:
    """An inclusive range of millisecond offsets relative to an event.

    A vehicle has at most one frame per millisecond, so ``length`` is also an upper bound on the number of
    frames per incident in the span, regardless of the raw row count.
    """

    start: int
    end: int

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"a span cannot start at {self.start} and end at {self.end}"
            )

    @property
    def length(self) -> int:
        return self.end - self.start + 1

    @property
    def condition(self) -> str:
        """SQL predicate matching rows whose offset ``dt`` is within the span."""
        return f"dt BETWEEN {self.start} AND {self.end}"

    def __or__(self, other: "Span") -> "Span":
        """Return the smallest span that covers both spans."""
        return Span(min(self.start, other.start), max(self.end, other.end))


AT_IMPACT = Span(0, 0)


@dataclass(frozen=True)
class Rules:
    """Configurable analysis parameters, e.g. ``Rules(tyre_min_kpa=210)``."""

    # Time windows relative to the first impact.
    window: Span = Span(-600_000, 60_000)
    drive: Span = Span(-600_000, 0)
    earlier_faults: Span = Span(-30_000, -5_000)
    warnings: Span = Span(-20_000, 0)
    approach: Span = Span(-10_000, 0)
    before_pulse: Span = Span(-10_000, -900)
    chart: Span = Span(-10_000, 10_000)
    response: Span = Span(-3_500, 10_000)
    pulse: Span = Span(-3_000, 3_000)
    aftermath: Span = Span(0, 60_000)

    # Maximum allowed difference between the impact time reported upstream and the observed time.
    claimed_time_tolerance_ms: float = 0.1

    # Maximum gap between frames in a continuous upload, equal to the slowest logger's sampling interval.
    max_silence_ms: int = 10_000

    # Driving style: each exceeded threshold adds one point to the score.
    speed_jump_kmh: float = 20
    scoring_speed_jumps: int = 2
    high_speed_kmh: float = 175
    hard_brake_percent: float = 80
    hard_accelerator_percent: float = 80
    hard_lateral_g: float = 0.4
    hard_longitudinal_g: float = 0.8
    aggressive_score: int = 3

    # Impact direction.
    frames_before_peak: int = 5
    min_impact_g: float = 0.1

    # Motion and pedals.
    motion_peak_readings: int = 3
    pedal_peak_readings: int = 10
    pedal_pressed_percent: float = 0.01
    moving_kmh: float = 1

    # Tyre pressure. The latest frames of each phase are excluded from the check.
    tyre_min_kpa: float = 228
    tyre_max_kpa: float = 440
    tyre_ignored_frames: int = 3

    # Post-impact safety response.
    window_open_percent: float = 20
    min_insulation: float = 450
    hazard_lights_state: int = 3
    high_voltage_off_states: tuple[int, ...] = (0, 3)
    motor_discharge_state: int = 9

    # Driver assistance: the inclusive (min, max) range of active state codes for each system.
    navigation_states: tuple[int, int] = (3, 9)
    cruise_states: tuple[int, int] = (2, 6)
    lane_centring_states: tuple[int, int] = (3, 11)
    emergency_braking_states: tuple[int, int] = (2, 2)
    collision_warning_states: tuple[int, int] = (2, 2)

    # Controllers in each safety-relevant subsystem.
    brake_controllers: tuple[str, ...] = ("BCP", "BCS")
    steer_controllers: tuple[str, ...] = ("EPS", "EPS2")
    power_controllers: tuple[str, ...] = ("FEDS", "REDS", "REDS2")


DEFAULT_RULES = Rules()
