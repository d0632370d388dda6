"""The two outside services that jobs call over HTTP: picture hosts and a language model."""

import json
import os
from collections.abc import Callable
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

API_KEY_VARIABLE = "CLAIMLOOM_MODEL_API_KEY"


def fetch_url(url: str, timeout_seconds: float) -> tuple[int, bytes | None]:
    """GET a URL. An error status comes back without a body; no answer at all raises ``OSError``."""
    try:
        request = Request(url, headers={"User-Agent": "claimloom"})
        with urlopen(request, timeout=timeout_seconds) as response:
            return response.status, response.read()
    except HTTPError as refusal:
        return refusal.code, None
    except (HTTPException, ValueError) as failure:
        raise OSError(f"cannot fetch {url}") from failure


def connect_chat_endpoint(
    url: str, model: str, timeout_seconds: float = 120.0
) -> Callable[[str], str]:
    """A client for a server with the common ``/chat/completions`` interface.

    The API key is read from the executor's environment, so it is never part of a plan or a log.
    """
    headers = {"Content-Type": "application/json"}
    if API_KEY_VARIABLE in os.environ:
        headers["Authorization"] = f"Bearer {os.environ[API_KEY_VARIABLE]}"

    def complete(prompt: str) -> str:
        body = {
            "model": model,
            "temperature": 0,
            "messages": [{"role": "user", "content": prompt}],
        }
        request = Request(url, json.dumps(body).encode(), headers)
        with urlopen(request, timeout=timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]

    return complete
