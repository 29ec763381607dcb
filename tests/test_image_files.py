import pytest

from cohortlab.operators.image_files import require_reader
from cohortlab.operators.images import MissingReader
from cohortlab.plans.image_jobs import fetch_chosen_images, fetch_cohort_jpegs
from cohortlab.sources.tables import Sources


def test_chosen_files_alone_are_decoded(spark, sf01, scratch_dir):
    """Real JPEG files, with made-up broken ones among them."""
    studies = spark.createDataFrame([(i, 10_000_001, f"image{i}") for i in range(1, 7)], "study_id bigint, subject_id bigint, dicom_id string")
    contents = [r.content for r in Sources(spark, sf01).cxr_jpegs.filter("length > 400").orderBy("path").select("content").limit(2).collect()]
    path = lambda i: f"files/p10/p10000001/s{i}/image{i}.jpg"
    files = [(path(1), contents[0]), (path(2), b""), (path(3), contents[1][:12]), (path(4), b"no such image"), (path(5).upper(), contents[1]), ("files/other.jpg", contents[1])]
    images = spark.createDataFrame([(p, bytearray(c)) for p, c in files], "path string, content binary")
    got = {r.study_id: r for r in fetch_chosen_images(studies, images, f"{scratch_dir}/files").collect()}
    assert {i: r.status for i, r in got.items()} == {1: "ok", 2: "broken", 3: "broken", 4: "broken", 5: "missing", 6: "missing"}
    assert got[1].height > 0 and got[1].width > 0 and 0 <= got[1].mean_grey <= 255
    assert got[2].height is None and got[2].mean_grey is None


def test_most_cohort_studies_have_a_usable_file(spark, sf01):
    rows = fetch_cohort_jpegs(spark, sf01).collect()
    usable = [r for r in rows if r.status == "ok"]
    assert len(usable) > 0.9 * len(rows) and len({r.study_id for r in rows}) == len(rows)


def test_a_missing_reader_is_an_error(spark):
    with pytest.raises(MissingReader):
        require_reader(spark, "no such format")
