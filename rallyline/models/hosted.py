"""Clients for text models on an HTTP model server, such as one co-located with each executor's GPU.

They use the ``/chat/completions`` and ``/embeddings`` endpoints that most model servers expose.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np


@dataclass(frozen=True)
class HostedNarrator:
    """Client for the language model ``name`` at ``base_url``.

    Failed requests rely on Spark task retries.
    """

    base_url: str
    name: str
    timeout_seconds: float = 60.0
    concurrency: int = 16

    def complete(
        self,
        system_prompt: str,
        user_prompt: str,
        *,
        temperature: float,
        max_tokens: int,
    ) -> str:
        """Request a chat completion and return its text."""
        payload = {
            "model": self.name,
            "messages": [
                {"role": "system", "content": system_prompt},
                {"role": "user", "content": user_prompt},
            ],
            "temperature": temperature,
            "max_tokens": max_tokens,
        }
        response = _post_json(
            f"{self.base_url}/chat/completions", payload, self.timeout_seconds
        )
        return response["choices"][0]["message"]["content"] or ""


@dataclass(frozen=True)
class HostedEmbedder:
    """Client for the embedding model ``name`` at ``base_url``, with vector size ``dimension``."""

    base_url: str
    name: str
    dimension: int
    texts_per_call: int = 128
    timeout_seconds: float = 60.0

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        """Return an embedding matrix with one row per text."""
        embeddings = []
        for batch in batched(texts, self.texts_per_call):
            payload = {"model": self.name, "input": batch}
            response = _post_json(
                f"{self.base_url}/embeddings", payload, self.timeout_seconds
            )
            embeddings += [
                item["embedding"]
                for item in sorted(response["data"], key=lambda item: item["index"])
            ]
        return np.array(embeddings)


def _post_json(url: str, body: dict, timeout_seconds: float) -> dict:
    headers = {"Content-Type": "application/json"}
    request = urllib.request.Request(url, json.dumps(body).encode(), headers)
    with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
        return json.load(response)
