import io
import json
import urllib.request

from farelake.sources.webhook import send_failure_alert

# Dummy URL, not a real endpoint.
WEBHOOK_URL = "https://chat.invalid/hooks/made-up-secret"


def test_alert_is_always_logged_and_posted_only_if_webhook_is_configured(
    monkeypatch, caplog
):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append((request.full_url, json.loads(request.data)))
        return io.BytesIO()

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    send_failure_alert(RuntimeError("first"))
    send_failure_alert(RuntimeError("second"), WEBHOOK_URL)
    assert caplog.messages == ["first", "second"]
    assert sent_requests == [(WEBHOOK_URL, {"text": "second"})]


def test_failed_post_does_not_raise_or_leak_webhook_url(monkeypatch, caplog):
    def failing_urlopen(request, timeout):
        raise ConnectionError(request.full_url)

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    send_failure_alert(RuntimeError("lost"), WEBHOOK_URL)
    assert "ConnectionError" in caplog.text and "made-up-secret" not in caplog.text
