"""Language model interface, prompts, and a template-based narrator that needs no model weights."""

from __future__ import annotations

import json
import random
import re
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple, Protocol

# Word limit requested in the prompt, and sampling parameters.
MAX_WORDS = 35
TEMPERATURE = 0.7
MAX_TOKENS = 60

SYSTEM_PROMPT = (
    "You call live tennis for a statistics dashboard. Reply with one specific sentence in the "
    f"present tense, of at most {MAX_WORDS} words. Quote the event's own ace count or speed, and "
    "claim nothing that the event or the background notes do not support."
)

# User prompt layout: EVENT_HEADING, event JSON, CONTEXT_HEADING, context, PROMPT_SUFFIX.
EVENT_HEADING = "What just happened, as JSON:\n"
CONTEXT_HEADING = "\n\nBackground notes:\n"
PROMPT_SUFFIX = "\n\nYour call:"

# Text and model name stored when the model returns only blank responses.
FALLBACK_LINE = "No commentary is available for this point."
FALLBACK_MODEL = "fallback"

_MAX_COMPLETION_ATTEMPTS = 3
_MAX_CONCURRENT_CALLS = 16
_VERBS = ("fires", "hammers", "slides", "cracks", "lands")
_SENTENCE_END_PATTERN = re.compile(r"[.!?](?:\s+|\Z)|\n")


class Narrator(Protocol):
    """Interface for prompt completion. ``name`` is stored with every generated line.

    The object is pickled into tasks, so implementations should connect or load lazily. Each task
    calls it from up to 16 threads at once, unless a ``concurrency`` attribute overrides that limit.
    """

    name: str

    def complete(
        self,
        system_prompt: str,
        user_prompt: str,
        *,
        temperature: float,
        max_tokens: int,
    ) -> str:
        """Return the completion text."""


class Completion(NamedTuple):
    """Generated commentary with its latency and model name."""

    commentary_text: str
    latency_ms: int
    model_name: str


def complete_all(
    narrator: Narrator,
    system_prompts: Sequence[str],
    user_prompts: Sequence[str],
    **sampling_params: float,
) -> list[Completion]:
    """Complete prompts with bounded concurrency and return the results in input order.

    Blank responses are retried. If every attempt is blank, the result is ``FALLBACK_LINE``,
    attributed to ``FALLBACK_MODEL``.
    """

    def complete_with_retries(system_prompt: str, user_prompt: str) -> Completion:
        start_time = time.perf_counter()
        attempts = (
            narrator.complete(system_prompt, user_prompt, **sampling_params).strip()
            for _ in range(_MAX_COMPLETION_ATTEMPTS)
        )
        line = next(filter(None, attempts), None)
        latency_ms = int((time.perf_counter() - start_time) * 1000)
        return Completion(
            line or FALLBACK_LINE, latency_ms, narrator.name if line else FALLBACK_MODEL
        )

    with ThreadPoolExecutor(
        getattr(narrator, "concurrency", _MAX_CONCURRENT_CALLS)
    ) as pool:
        return list(pool.map(complete_with_retries, system_prompts, user_prompts))


@dataclass(frozen=True)
class TemplateNarrator:
    """Describes the prompt's event, adding a player fact from the context if the word limit allows.

    Higher temperatures vary the verb more. Sampling is seeded from the event JSON, so a retried
    task produces the same line. Each word counts as one token.
    """

    name: str = "template-narrator"
    concurrency: int = 1

    def complete(
        self,
        system_prompt: str,
        user_prompt: str,
        *,
        temperature: float,
        max_tokens: int,
    ) -> str:
        """Generate one sentence using only information from the prompt."""
        event_json, _, context = user_prompt.removeprefix(EVENT_HEADING).partition(
            CONTEXT_HEADING
        )
        event = json.loads(event_json)
        player = event["player"]
        ace_count = event["ace_count"] or 0
        speed = event["speed_kmh"] or 0
        weights = [temperature**rank for rank in range(len(_VERBS))]
        (verb,) = random.Random(event_json).choices(_VERBS, weights)
        action = f"{verb} ace number {ace_count}" if ace_count > 0 else f"{verb} an ace"
        if speed > 0:
            action += f" at {speed} km/h"

        def fits_word_limit(text: str) -> bool:
            return len(text.split()) <= min(MAX_WORDS, max_tokens)

        use_player_name = bool(player and player.strip()) and fits_word_limit(
            f"{player} {action}"
        )
        line = f"{player if use_player_name else 'The server'} {action}"
        if event["tournament"] and fits_word_limit(
            f"{line} in the {event['tournament']}"
        ):
            line += f" in the {event['tournament']}"
        if use_player_name:
            facts = (
                fact for fact in _SENTENCE_END_PATTERN.split(context) if player in fact
            )
            candidates = (
                f"{line}, and the notes add: {fact}"
                for fact in facts
                if re.search(r"\d", fact)
            )
            line = next(filter(fits_word_limit, candidates), line)
        return " ".join(line.split()) + "."
