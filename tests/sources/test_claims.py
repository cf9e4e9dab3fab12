"""Tests that leases are mutually exclusive, are released on exit and expire if the holder dies."""

import time
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from closebook.sources.claims import Lease, LeaseHeldError, LeaseExpiredError


def test_only_one_concurrent_acquire_succeeds(spark, output_dir):
    barrier = Barrier(2, timeout=60)

    def try_acquire(_):
        barrier.wait()
        try:
            with Lease(spark, output_dir):
                barrier.wait()
                return "won"
        except LeaseHeldError:
            barrier.wait()
            return "lost"

    with ThreadPoolExecutor(2) as pool:
        for _ in range(100):
            assert sorted(pool.map(try_acquire, range(2))) == ["lost", "won"]


def test_lease_reports_owner_renews_and_is_released_on_error(spark, output_dir):
    with pytest.raises(KeyError), Lease(
        spark, output_dir, "controller", term=2
    ) as lease:
        time.sleep(3)
        lease.confirm()
        with pytest.raises(LeaseHeldError, match="controller"), Lease(
            spark, output_dir
        ):
            pass
        raise KeyError("failed")
    with Lease(spark, output_dir) as lease:
        lease.confirm()


def test_expired_holder_is_replaced_and_cannot_release_new_lease(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(Lease, "_renew", lambda self: None)
    stale_lease = Lease(spark, output_dir, term=0.5).__enter__()
    with Lease(spark, output_dir, wait=30) as new_lease:
        with pytest.raises(LeaseExpiredError):
            stale_lease.confirm()
        stale_lease.__exit__()
        new_lease.confirm()
        with pytest.raises(LeaseHeldError), Lease(spark, output_dir):
            pass
