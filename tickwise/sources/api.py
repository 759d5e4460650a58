"""A Spark data source that lands market API responses, one row per request attempt.

``spark.read.format("market_api")`` fetches each listed coin's chart or candle
series on the executors and returns rows in the ``landed_payloads`` schema, so
the loads downstream (:mod:`tickwise.sources.payloads`) decide what loaded,
what was skipped and what failed. Write the rows out once and decode from the
written table: a re-run task would otherwise call the API again.

Retry rules, by ``policy``:

* ``daily``: a 429 waits ``rate_limit_wait`` seconds and retries once; a
  second 429 skips the coin; any other status is final.
* ``hourly``: 429, 500, 502, 503 and 504 are retried up to three attempts in
  all, waiting 2 and then 4 seconds; any other status is final at once.

With ``on_failure=stop`` a request that fails ends the read; by default it is landed like the others. Daily charts ask for
``interval=daily`` unless the option ``interval`` says otherwise (empty: none).

``spark.readStream`` polls the coins once an hour. Its offsets are scheduled hours, so a stream that was stopped goes on with the first
hour it has not finished; ``first_hour`` (hours since 1970, by default the current one) says where a new stream begins, and ``last_hour`` where
a replay ends.

Coins are split across ``partitions`` tasks, which bounds how many requests
run at once; inside a task coins are fetched one after another with a
``pace`` pause after each; ``wait_scale`` multiplies every wait. The
transport is ``http`` (``base_url`` plus a path template, and ``api_key`` sent
as the query parameter ``api_key_param`` when given) or ``replay``, a JSON
file of canned responses for tests.
"""

from __future__ import annotations

import datetime as dt
import json
import secrets
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from tickwise.schemas import LANDED_PAYLOADS
from tickwise.sources.payloads import DAILY_SKIP_STATUS, DAILY_WAITS, HOURLY_MAX_ATTEMPTS, HOURLY_RETRY_STATUSES, HOURLY_WAITS

class RequestFailedError(RuntimeError):
    """Raised with ``on_failure=stop`` when a request ends on neither a 200 nor a rate limit."""


class CoinPartition(InputPartition):
    """The coins one task fetches, with the request numbers reserved for them."""

    def __init__(self, index: int, coins: list[tuple[int, str]]):
        super().__init__(index)
        self.coins = coins


def _http_get(url: str, timeout: float, headers: dict[str, str]) -> tuple[int, str | None]:
    try:
        with urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else None
        return err.code, body


class _Replay:
    """Canned responses: ``{"coin|endpoint": [[status, body], ...]}``, consumed in order."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.responses = {k: list(v) for k, v in json.load(f).items()}

    def get(self, coin: str, endpoint: str) -> tuple[int, str | None]:
        queue = self.responses.get(f"{coin}|{endpoint}", [])
        if not queue:
            return 404, None
        status, body = queue.pop(0)
        return int(status), body


class MarketApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = options
        self.coins = [c.strip() for c in options.get("coins", "").split(",") if c.strip()]
        self.endpoint = options.get("endpoint", "market_chart")
        self.vs_currency = options.get("vs_currency", "usd")
        self.days = int(options.get("days", "730" if self.endpoint == "market_chart" else "180"))
        self.policy = options.get("policy", "hourly" if self.days == 1 else "daily")
        daily_chart = self.endpoint == "market_chart" and self.days != 1
        self.interval = options.get("interval", "daily" if daily_chart else "")
        self.stop = options.get("on_failure", "report") == "stop"
        # Requests landed by separate reads must never share an id.
        self.first_request = int(options.get("first_request_id") or secrets.randbits(36) << 20)
        scale = float(options.get("wait_scale", "1"))
        self.pace = float(options.get("pace", "5")) * scale
        self.rate_limit_wait = float(options.get("rate_limit_wait", DAILY_WAITS[0])) * scale
        self.retry_waits = [w * scale for w in HOURLY_WAITS]
        self.parallel = max(1, int(options.get("partitions", "4")))

    def partitions(self) -> list[InputPartition]:
        numbered = [(self.first_request + i, coin) for i, coin in enumerate(self.coins)]
        n = min(self.parallel, len(numbered)) or 1
        return [CoinPartition(i, numbered[i::n]) for i in range(n)]

    def _transport(self):
        if self.options.get("transport", "http") == "replay":
            replay = _Replay(self.options["replay"])
            return replay.get
        base = self.options["base_url"].rstrip("/")
        template = self.options.get("path", "coins/{coin}/{endpoint}")
        timeout = float(self.options.get("timeout", "30"))
        key = self.options.get("api_key")

        def get(coin: str, endpoint: str) -> tuple[int, str | None]:
            query = {"vs_currency": self.vs_currency, "days": str(self.days)}
            if self.interval:
                query["interval"] = self.interval
            headers = {}
            if key and "api_key_header" in self.options:  # keeps the key out of logged addresses
                headers[self.options["api_key_header"]] = key
            elif key:
                query[self.options["api_key_param"]] = key
            path = template.format(coin=urllib.parse.quote(coin), endpoint=endpoint)
            return _http_get(f"{base}/{path}?{urllib.parse.urlencode(query)}", timeout, headers)

        return get

    def _attempts(self, get, coin: str) -> Iterator[tuple[int, int, dt.datetime, str | None]]:
        attempt = 0
        while True:
            attempt += 1
            requested_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            status, body = get(coin, self.endpoint)
            yield attempt, status, requested_at, body
            if self.policy == "daily":
                if status == 429 and attempt == 1:
                    time.sleep(self.rate_limit_wait)
                    continue
                return
            if status in HOURLY_RETRY_STATUSES and attempt < HOURLY_MAX_ATTEMPTS:
                time.sleep(self.retry_waits[attempt - 1])
                continue
            return

    def read(self, partition: CoinPartition):
        get = self._transport()
        for request_id, coin in partition.coins:
            for attempt, status, requested_at, body in self._attempts(get, coin):
                yield (
                    request_id * 10 + attempt,
                    request_id,
                    coin,
                    self.endpoint,
                    self.vs_currency,
                    self.days,
                    attempt,
                    requested_at,
                    status,
                    body,
                )
            skipped = self.policy == "daily" and status == DAILY_SKIP_STATUS
            if self.stop and status != 200 and not skipped:
                raise RequestFailedError(f"{self.endpoint} of {coin} ended on status {status}")
            time.sleep(self.pace)


class HourlyPollReader(MarketApiReader, DataSourceStreamReader):
    """One poll of every coin for each scheduled hour; the hour is the offset and names the requests."""

    def __init__(self, options: dict[str, str]):
        super().__init__({"days": "1", **options})

    def _this_hour(self) -> int:
        return int(self.options.get("last_hour") or time.time() // 3600)

    def initialOffset(self) -> dict[str, int]:
        return {"next_hour": int(self.options.get("first_hour") or self._this_hour())}

    def latestOffset(self) -> dict[str, int]:
        return {"next_hour": self._this_hour() + 1}

    def partitions(self, start: dict[str, int], end: dict[str, int]) -> list[InputPartition]:
        hours = range(start["next_hour"], end["next_hour"])
        polls = [(hour * 1_000_000 + i, coin) for hour in hours for i, coin in enumerate(self.coins)]
        n = min(self.parallel, len(polls))
        return [CoinPartition(i, polls[i::n]) for i in range(n)]

    def commit(self, end: dict[str, int]) -> None:
        """The checkpoint keeps the offsets; nothing is held outside it."""


class MarketApiSource(DataSource):
    """``format("market_api")``: one landed row per API request attempt."""

    @classmethod
    def name(cls) -> str:
        return "market_api"

    def schema(self):
        return LANDED_PAYLOADS

    def reader(self, schema) -> DataSourceReader:
        return MarketApiReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return HourlyPollReader(self.options)


def register(spark: SparkSession) -> None:
    """Register the source with a session; its code ships with each task."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(MarketApiSource)
