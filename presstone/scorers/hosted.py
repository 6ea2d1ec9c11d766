"""Callable client for a language model served by a chat-completions endpoint."""

import json
import os
from dataclasses import dataclass

from presstone.functions.scores import INSTRUCTION
from presstone.sources.web import WebClient


@dataclass(frozen=True)
class HostedModel:
    """Sends the system prompt and one user prompt to ``endpoint`` and returns the reply text.

    ``key_variable`` names the environment variable that holds the API key on the executors, so
    the key itself never appears in a query plan, serialized task or log. Wrap the model in a
    ``FunctionScorer`` to control concurrency.
    """

    endpoint: str
    model: str
    key_variable: str | None = None
    client: WebClient = WebClient()

    def __call__(self, prompt: str) -> str | None:
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable].strip()}"
        request = {
            "model": self.model,
            "messages": [
                {"role": "system", "content": INSTRUCTION},
                {"role": "user", "content": prompt},
            ],
        }
        response = self.client.request(
            self.endpoint, json.dumps(request).encode(), headers
        )
        return json.loads(response)["choices"][0]["message"]["content"]
