"""Failure alerts sent to the team's chat webhook."""

import json
import logging
import urllib.request

log = logging.getLogger(__name__)

_TIMEOUT_SECONDS = 10


def send_failure_alert(failure: Exception, webhook_url: str | None = None) -> None:
    """Log a failure and post it to the webhook, if set. Delivery errors never mask the failure."""
    log.error("%s", failure)
    if not webhook_url:
        return
    payload = json.dumps({"text": str(failure)}).encode()
    try:
        request = urllib.request.Request(
            webhook_url, payload, {"Content-Type": "application/json"}
        )
        urllib.request.urlopen(request, timeout=_TIMEOUT_SECONDS).close()
    except Exception as error:
        # Log only the exception type: the webhook URL is a secret and may appear in the message.
        log.warning("The alert could not be posted: %s", type(error).__name__)
